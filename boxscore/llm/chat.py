"""Chats as training texts with a loss mask.

A conversation is cut into windows by its turns' running token count: a turn
that crosses a multiple of the budget stands alone, those between two
crossings share a window.  Later windows repeat the system turn and the last
few turns as context.  Only assistant turns that are new in their window are
targets, so each is learned once.

Each turn reads ``<turn>ROLE``, a line end, its text and ``</turn>``.  Inside
roles and texts ``<`` is written ``\\l``, a backslash ``\\b`` and, in roles, a
line end ``\\n``: no text can look like a mark, and reading is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET, HISTORY = 1024, 256
OPEN, CLOSE = "<turn>", "</turn>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def word_tokens(text: Column) -> Column:
    """A turn's length in words and marks, where no token count is at hand."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("long") + 1


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text; other columns are
    ignored) into windows of at most ``budget`` new tokens.

    Returns conv_id, window (from 0), text, n_context (turns repeated at the
    start, all masked), n_turns (new ones) and loss, the spans of the text in
    characters that count towards the loss.  Turns come in order of their
    number, missing ones first, then of role and text; repeated rows are turns
    of their own.  Null roles and texts count as empty.  Rows without a
    conv_id form one conversation.  A single turn longer than the budget is a
    window of its own and stays whole.  An empty table gives no windows.
    """
    text, role = (F.coalesce(F.col(x), F.lit("")) for x in ("text", "role"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"), word_tokens(text).alias("tokens"))
    marked = F.struct(F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")).alias("role"), escape(F.col("text")).alias("text"))
    rows = rows.withColumns({"place": F.row_number().over(order), "end": F.sum("tokens").over(so_far), "said": marked})
    system = F.first(F.when(F.col("role") == "system", F.struct("place", "said")), ignorenulls=True).over(so_far)
    begin = F.col("end") - F.col("tokens")
    rows = rows.withColumns({"system": system, "begin": begin, "cell": F.floor(begin / budget), "last_cell": F.floor((F.col("end") - 1) / budget)})
    # The turns that began in the last ``history`` tokens before this one.
    before = Window.partitionBy("conv_id").orderBy("begin").rangeBetween(-history, -1)
    rows = rows.withColumn("recent", F.collect_list(F.struct("place", "said")).over(before))
    new = F.struct("place", "said", (F.col("role") == "assistant").alias("target"), "recent", "system")
    windows = rows.groupBy("conv_id", "cell", "last_cell").agg(F.array_sort(F.collect_list(new)).alias("new"))
    first = F.col("new")[0]
    recent = F.array_sort(first["recent"])
    lead = first["system"]
    has_lead = lead.isNotNull() & (lead["place"] < first["place"]) & ~F.exists(recent, lambda x: x["place"] == lead["place"])
    context = F.concat(F.when(has_lead, F.array(lead)).otherwise(F.slice(recent, 1, 0)), recent)

    def turn_text(said: Column) -> Column:
        return F.concat(F.lit(OPEN), said["role"], F.lit("\n"), said["text"], F.lit(CLOSE))

    windows = windows.withColumn("context", context)
    head = F.array_join(F.transform("context", lambda x: turn_text(x["said"])), "")
    windows = windows.withColumns({"head": head, "parts": F.transform("new", lambda x: turn_text(x["said"]))})
    # Where each new turn's text ends, by a running sum over the parts.
    zero = F.struct(F.char_length("head").cast("long").alias("at"), F.array().cast("array<struct<begin:bigint,end:bigint>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        text_begin = state["at"] + len(OPEN) + F.char_length(x["said"]["role"]) + 1
        text_end = text_begin + F.char_length(x["said"]["text"])
        span = F.array(F.struct(text_begin.cast("long").alias("begin"), text_end.cast("long").alias("end")))
        return F.struct((text_end + len(CLOSE)).cast("long").alias("at"), F.when(x["target"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("cell", "last_cell")) - 1
    return windows.select(
        "conv_id", number.alias("window"), F.concat("head", F.array_join("parts", "")).alias("text"), F.size("context").alias("n_context"),
        F.size("new").alias("n_turns"), F.aggregate("new", zero, step)["spans"].alias("loss"))


def read_chats(windows: DataFrame) -> DataFrame:
    """Conversations back from their windows: conv_id, turns (role, text),
    learned (all text under the loss mask, in order) and formatted_chars."""
    pieces = F.filter(F.split("text", CLOSE), lambda x: x != "")

    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(OPEN) + 1, 1 << 30)
        role = F.substring_index(body, "\n", 1)
        text = body.substr(F.char_length(role) + 2, F.char_length(body))
        return F.struct(unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    turns = F.transform(F.slice(pieces, F.col("n_context") + 1, F.greatest("n_turns", F.lit(1))), turn)
    learned = F.array_join(F.transform("loss", lambda x: unescape(F.col("text").substr(x["begin"].cast("int") + 1, (x["end"] - x["begin"]).cast("int")))), "")
    one = F.struct("window", turns.alias("turns"), learned.alias("learned"))
    chats = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("all"), F.sum(F.char_length("text")).alias("formatted_chars"))
    return chats.select("conv_id", F.flatten("all.turns").alias("turns"), F.array_join("all.learned", "").alias("learned"), "formatted_chars")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all chats and describe what reading them back gives."""
    chats = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
