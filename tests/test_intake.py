"""Mail selection, attachment walk, naming and decoding."""

import base64
from passbook.operators import renaming as R

PART = "struct<kind:string, attachment_id:string, file_name:string, data:string, parts:array<struct<kind:string, attachment_id:string, file_name:string, data:string, parts:array<struct<kind:string, attachment_id:string, file_name:string, data:string>>>>>"
SCHEMA = f"message_id string, mailbox string, provider string, sender string, subject string, received string, has_attachments boolean, parts array<{PART}>"
PDF = b"%PDF-1.4 made-up test bytes \xff\xfe"
STD = base64.b64encode(PDF).decode()
URL = base64.urlsafe_b64encode(PDF).decode()
FILE = "#microsoft.graph.fileAttachment"


def _leaf(kind, att, data):
    return {"kind": kind, "attachment_id": att, "file_name": "x.pdf", "data": data}


def _messages(spark):
    # Mailbox messages made up for the tests.
    gmail_tree = [{
        "kind": "multipart/mixed", "attachment_id": None, "file_name": "", "data": None,
        "parts": [
            {"kind": "text/plain", "attachment_id": None, "file_name": "", "data": "aGk=", "parts": None},
            {"kind": "multipart/alternative", "attachment_id": "", "file_name": "", "data": None,
             "parts": [_leaf("application/pdf", "A1", URL), _leaf("application/pdf", "A2", "")]},
        ],
    }]
    rows = [
        ("m1", "mbx", "outlook", "Bank@Example.com", "e-Statement: April/2025", "2025-05-02T10:00:00Z", True,
         [dict(_leaf(FILE, "a0", STD), parts=None), dict(_leaf("#microsoft.graph.itemAttachment", "a1", STD), parts=None)]),
        ("m0", "mbx", "OUTLOOK", "bank@example.com", "Your E-STATEMENT", "2025-05-01T10:00:00Z", True,
         [dict(_leaf(FILE, "a0", STD), parts=None)]),
        ("m2", "mbx", "gmail", "noreply@g.example", "Statement, May", "Sun, 1 Jun 2025 03:39:51 +0530", True, gmail_tree),
        ("m3", "mbx", "outlook", "other@example.com", "e-Statement", "2025-05-02T10:00:00Z", True, []),
        ("m4", "mbx", "outlook", "bank@example.com", "e-Statement", "2025-05-02T10:00:00Z", False, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _routes(spark):
    return spark.createDataFrame(
        [("AXIS", "outlook", "bank@example.com", "e-statement"), ("KOTAK", "gmail", "NOREPLY@g.example", "")],
        "bank string, provider string, sender string, subject_query string",
    )


def test_scan_and_rename_plan(spark):
    root = "file:/store/"
    files = spark.createDataFrame(
        [
            (root + "mbx/axis_stmt sept-24.pdf", 1, b"a"),
            (root + "mbx/axis_Statement September 2024.pdf", 1, b"b"),
            (root + "mbx/axis_notes.PDF", 1, b"c"),
            (root + "mbx/archive/axis_stmt oct-24.pdf", 1, b"d"),
        ],
        "path string, length long, content binary",
    )
    scanned = R.scan_statement_files(files, root)
    assert sorted(r.file_name for r in scanned.collect()) == ["axis_Statement September 2024.pdf", "axis_stmt sept-24.pdf"]
    plan = {r.old: (r.new, r.renamed, r.kept) for r in R.rename_plan(scanned).collect()}
    assert plan == {
        "axis_stmt sept-24.pdf": ("axisbank_statement_september_2024.pdf", "Y", True),
        "axis_Statement September 2024.pdf": ("axisbank_statement_september_2024.pdf", "Y", False),
    }
