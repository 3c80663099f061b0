"""Formatting conversations for training with one loss mask over what the assistant says.

A conversation is one text. Adjacent turns of one role share a block:

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Control strings inside texts are escaped, so the turns can be read back exactly. Everything
is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, BETWEEN, END, LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    r"""Make sure that no control string is left: ``<|`` gets a backslash inside, ``<\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _merge_turns(turns: Column) -> Column:
    """Blocks (role, texts) of adjacent turns (turn, role, text) with the same role."""
    def blocks(turns: Column) -> Column:
        opens = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                         lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
        return _with(opens, lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(turns, start)["role"].alias("role"),
            F.transform(F.slice(turns, start + 1, F.coalesce(F.get(starts, k + 1), F.size(turns)) - start),
                        lambda turn: turn["text"]).alias("texts"))))

    return _with(turns, blocks)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): ``conv_id`` and ``segments``.

    Segments (text, loss) in order make up the formatted text; those with ``loss`` are what
    the assistant says. Turns are ordered by number, then role and text; null numbers come
    first, null roles and texts count as empty, repeated rows are repeated turns, and rows
    without a conv_id form one conversation. A conversation is one row, so its text must fit
    in a string (2 GB).
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))

    def segment(text: Column, loss: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(block: Column) -> Column:
        texts = F.transform(block["texts"], lambda text, k: F.array(
            segment(F.when(k > 0, BETWEEN).otherwise(F.concat(F.lit(START), block["role"], F.lit("\n")))),
            segment(text, block["role"] == ASSISTANT)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END))))

    blocks = _merge_turns(F.sort_array(F.collect_list("said")))
    return rows.groupBy("conv_id").agg(F.flatten(F.transform(blocks, written)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        name = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def summarise_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what reading the result back gives.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask) and
    ``formatted_chars``.
    """
    written = format_conversations(turns).select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                                                 loss_text(F.col("segments")).alias("loss"))
    read = written.select("*", read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
