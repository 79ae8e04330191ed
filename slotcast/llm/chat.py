"""Chat formatting from event logs, with DataFrame functions only.

A log holds one row for each event of a conversation: `delta` appends text to a
message, `edit` puts new text in its place, `regenerate` throws away what it has.
Events are folded in order of `seq` for each message first and the messages of
a conversation are then rendered, so no step sorts more than one message's
events or one conversation's messages.

The template is `<|im_start|>role`, newline, text, `<|im_end|>`, newline.
Control strings inside roles and texts get a backslash after their first
character and backslashes are doubled, so nothing in a text can end a turn, and
the output reads back exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of the control strings of common chat templates.
CONTROL = r"([<\[])(?=\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of a log with conv_id, turn,
    seq, event, role, text.

    An event delivered twice counts once.  A NULL text is empty; the role is
    that of the first event that has one, or else empty.  A message whose last
    event is `regenerate` is empty."""
    reset = F.max(F.when(F.col("event") != "delta", F.col("seq")))
    folded = log.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_set(F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text")))).alias("events"),
        reset.alias("reset"), F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("lead"))
    live = F.filter("events", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    return folded.select("conv_id", "turn", F.coalesce("lead.role", F.lit("")).alias("role"),
                         F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, formatted, and loss_spans: start and length, in characters of
    `formatted`, of each text by `learned_role`."""
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit("\n"))
    parts = messages.select("conv_id", "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    parts = parts.withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
    running = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("piece")).over(running)
    start = end - F.length("piece") + F.length("head")
    parts = parts.withColumn("span", F.when(F.col("role") == learned_role, F.struct(start.alias("start"), F.length("body").alias("length"))))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "piece"))).alias("pieces"),
                                          F.array_sort(F.collect_list("span")).alias("loss_spans"))
    return joined.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text), read back from rendered text."""
    role = lambda p: F.regexp_extract(p, r"(?s)^((?:[^\\\n]++|\\.)*+)\n", 1)
    text = lambda p: F.substring(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 1 - len(CLOSE))
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))),
                       lambda p: F.struct(unescape(role(p)).alias("role"), unescape(text(p)).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    # The text is bound to a lambda variable, so it is made once and not for each span.
    return F.transform(F.array(formatted), lambda f: F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(f, (s["start"] + 1).cast("int"), s["length"]))), ""))[0]
