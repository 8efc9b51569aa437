"""Column builders: string, date, money and naming rules as Spark expressions."""
