import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from passbook.config import Settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("passbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="passbook-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


# Keyword lists invented for the tests (category payees and one person).
TEST_LISTS = {
    "MY_BANKS": ("TAMARIND", "MONSOON", "PEACOCK"),
    "DATE_FORMAT": ("%d/%m/%Y", "%d-%m-%Y"),
    "FOOD_DELIVERY": ("QUICKBITE",),
    "GROCERY": ("FRESHMART",),
    "SHOPPING": ("MEGASTORE",),
    "TRANSPORT": ("CITYCAB",),
    "HEALTHCARE": ("PHARMACY",),
    "RESTAURANTS": ("BISTRO",),
    "FRUITS_VEGETABLES_FISH": ("VEGSTALL",),
    "INTEREST_INCOME": ("INT.PD",),
    "RENT": ("RENT",),
    "CARRIER_LIST": ("TELCO",),
    "EMI_LIST": ("ACH-DR",),
    "SPECIAL_EMI": ("HOMELOAN",),
    "CREDIT_CARD_PAYMENT": ("CARDBILL",),
    "SUBSCRIPTION_SERVICES": ("STREAMFLIX",),
    "UTILITY_BILLS": ("POWERCO",),
    "FOODS_DRINKS": ("TEAHOUSE",),
    "ENTERTAINMENT": ("CINEMA",),
    "EDUCATION": ("ACADEMY",),
    "PERSONAL_TYPE": ("ASHA RAO",),
    "RECURRING_PAYMENTS": ("STREAMFLIX", "RENT", "ACH-DR"),
}

# Header texts of the made-up banks, per field.
HEADERS = {
    "date": ("Posted On", "Day"),
    "description": ("Narrative Text", "Remarks"),
    "debit": ("Paid Out", "Out"),
    "credit": ("Paid In", "In"),
    "balance": ("Running Total",),
}
LAYOUTS = tuple((bank, field, a, a.lower()) for bank in ("MONSOON", "PEACOCK", "TAMARIND") for field, texts in HEADERS.items() for a in texts)


@pytest.fixture(scope="session")
def test_settings():
    return Settings(dict(TEST_LISTS), LAYOUTS)
