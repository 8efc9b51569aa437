"""Conversations as training text, from turns made of typed parts.

A turn holds text, images, audio and documents in any order.  Each part is
visited by its kind: text is escaped, anything else leaves a placeholder, and
its reference and the number of tokens that the placeholder expands to go to
the conversation's list of attachments, in the order of the placeholders.

Text may itself say what the template says.  A backslash behind the first
character of such a string keeps the two apart, and reading takes it off again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is START role BODY text END.
START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The role whose text is trained.
TRAINED = "assistant"

#: What tokenizers of chat models read as one special token, behind its first character.
_CONTROL = r"(?:\|\w+\|>|/?s>|/?INST\])"

#: One content part; the fields that don't belong to its kind are null.
PART = "struct<kind string, text string, ref string, width int, height int, seconds double, pages int>"

#: Pixels that a square patch of an image covers on each side, and tokens per second of audio and per page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1024


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


#: Tokens that the placeholder of each kind expands to.
EXPANDED: dict[str, Callable[[Column], Column]] = {
    "image": lambda p: F.ceil(p["width"] / PATCH) * F.ceil(p["height"] / PATCH),
    "audio": lambda p: F.ceil(p["seconds"] * PER_SECOND),
    "document": lambda p: p["pages"].cast("long") * PER_PAGE,
}


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _placeholder(part: Column) -> Column:
    return F.concat(F.lit("<|"), F.when(part["kind"].isin(*EXPANDED), part["kind"]).otherwise("file"), F.lit("|>"))


def _attachment(part: Column) -> Column:
    tokens = F.lit(None).cast("long")
    for kind, count in EXPANDED.items():
        tokens = F.when(part["kind"] == kind, count(part)).otherwise(tokens)
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens"))


def _segment(text: Column | str, trained: Column | bool = False) -> Column:
    return F.struct((text if isinstance(text, Column) else F.lit(text)).alias("text"), F.coalesce(F.lit(trained), F.lit(False)).alias("trained"))


def text_part(text: Column) -> Column:
    """A content part that holds ``text``."""
    none = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()])


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``parts`` as an array of ``PART``) to one row per conversation.

    ``formatted`` is the text a model reads and ``segments`` the same text in
    pieces, of which those marked ``trained`` count for the loss: the text
    parts of assistants.  ``attachments`` has ``kind``, ``ref`` and ``tokens``
    of each placeholder.

    Parts of one turn stand on lines of their own.  Null texts, null parts and
    turns without parts are empty, and a null role has an empty name.  A part of
    an unknown kind is a file of one token, as is one whose size is null.
    Turns without a number come first, and turns with the same number go by
    role and text; repeated rows are turns of their own.
    """
    trained = F.col("role") == TRAINED
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull())

    def visit(part: Column, at: Column) -> Column:
        own = F.when(_is_text(part), _segment(escape(F.coalesce(part["text"], F.lit(""))), trained)).otherwise(_segment(_placeholder(part)))
        return F.when(at == 0, F.array(own)).otherwise(F.array(_segment("\n"), own))

    head = _segment(F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(BODY)))
    visited = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.concat(F.array(head), F.flatten(F.transform(parts, visit)), F.array(_segment(END))).alias("segments"),
            F.transform(F.filter(parts, lambda p: ~_is_text(p)), _attachment).alias("attachments"),
        ).alias("said"),
    )
    chats = visited.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = chats.select("conv_id", F.flatten("said.segments").alias("segments"), F.flatten("said.attachments").alias("attachments"))
    return whole.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments")


def turns_of(formatted: Column) -> Column:
    """The turns that ``formatted`` holds, as ``role`` and ``text``, unescaped."""

    def read(turn: Column) -> Column:
        role, text = F.substring_index(turn, BODY, 1), F.substring_index(F.substring_index(turn, BODY, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    marked = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))), read)


def digests(chats: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from it.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` and ``loss_chars`` the trained text, unescaped.
    """
    turns = turns_of(F.col("formatted"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "formatted", "attachments", turns.alias("turns"), loss.alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attached_tokens"),
    )


def formatted_texts(turns: DataFrame) -> DataFrame:
    """``digests`` of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): every text is one part."""
    return digests(format_chats(turns.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts"))))
