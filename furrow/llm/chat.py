"""Chat formatting: conversations as training windows of a bounded length.

Everything here is built-in column functions. Prefix sums of the turns' token counts place each
turn in a window; windows keep the system turn, repeat a limited history, and list the targets: the
assistant texts on which a model is trained, each in one window only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What follows < or [ in the control strings of common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
WINDOW_TOKENS, HISTORY_TOKENS = 2048, 256


def escape(text: Column) -> Column:
    """`text` with a backslash inside every control string (one more where some are there)."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(ROLE_END), text, F.lit(END))


def estimated_tokens(role: Column, text: Column) -> Column:
    return (F.ceil((F.octet_length(role) + F.octet_length(text)) / 4) + 4).cast("long")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """One row per window: `conv_id`, `window`, `formatted`, `n_repeated`, `targets`.

    No window has more than `window_tokens`, unless a single turn has; turns are never cut. A token is
    taken as four bytes of UTF-8, and each turn has four more. A turn that needs over half of what the
    system turn and the history leave has a window of its own. The turns between two of those go into
    windows by their prefix sums, in steps of that half, so that the last turn of a step fits too.

    Later windows start with the conversation's opening system turn, if that needs at most a quarter of
    a window (and doesn't take the room of a turn that fits alone), and with the turns that begin within `history_tokens` before the window, as far as there
    is room: `n_repeated` turns in all. `targets` lists start and length, in characters of `formatted`,
    of the assistant texts that are not repeated.

    Turns go by number, then role and text; those without a number come last. A NULL role or text is
    empty. Repeated rows are turns of their own. Rows with a NULL `conv_id` form one conversation.
    An empty table gives an empty result; other columns are not read.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), escape(F.coalesce(F.col(role), F.lit(""))).alias("role"), escape(F.coalesce(F.col(text), F.lit(""))).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("conv_id").orderBy("before").rangeBetween(0, history_tokens)
    last = lambda c: F.lag(c).over(Window.partitionBy("conv_id").orderBy("n"))
    opening = (F.col("n") == 1) & (F.col("role") == "system") & (F.col("tokens") <= window_tokens / 4)
    tokens, system_tokens = F.col("tokens"), F.coalesce(F.first(F.when(opening, F.col("tokens")), True).over(so_far), F.lit(0))
    room = F.col("room")
    placed = (
        rows.select("*", estimated_tokens(F.col("role"), F.col("text")).alias("tokens"), F.row_number().over(order).alias("n"))
        .withColumn("before", F.sum("tokens").over(so_far) - tokens)
        .withColumn("room", window_tokens - system_tokens)
        .withColumn("large", tokens * 2 > F.greatest(room - history_tokens, F.lit(2)))
        .withColumn("n_large", F.count_if("large").over(so_far))
        .withColumn("since", F.col("before") - F.coalesce(F.max(F.when(F.col("large"), F.col("before") + tokens)).over(so_far), F.lit(0)))
        .withColumn("step", F.when(F.col("large"), -1).otherwise(F.floor(F.col("since") * 2 / F.greatest(room - history_tokens, F.lit(2)))))
        .withColumn("opens", (F.col("n") == 1) | (F.col("n_large") != last("n_large")) | (F.col("step") != last("step")))
        .withColumn("own", F.count_if("opens").over(so_far) - 1)
        .withColumn("system", F.when(~F.col("large") | ~tokens.between(room + 1, window_tokens), F.first(F.when(opening, F.col("text")), True).over(so_far)))
        # How far back the history of the window reaches that this turn opens.
        .withColumn("reach", F.when(F.col("large"), F.least(room - tokens, F.lit(history_tokens))).otherwise(history_tokens))
        .withColumn("next", F.collect_list(F.when(F.col("opens"), F.struct("own", (F.col("before") - F.col("reach")).alias("since")))).over(ahead))
        .withColumn("next", F.filter("next", lambda w: ~opening & (w["own"] > F.col("own")) & (w["since"] <= F.col("before"))))
        .withColumn("window", F.explode(F.concat(F.array("own"), F.col("next.own"))))
        .withColumn("repeated", F.col("window") > F.col("own"))
        .withColumn("rendered", _rendered(F.col("role"), F.col("text")))
    )
    inside = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    text_start = F.sum(F.length("rendered")).over(inside) - F.length("rendered") + F.length(F.concat(F.lit(START), "role", F.lit(ROLE_END)))
    target = F.when(~F.col("repeated") & (F.col("role") == "assistant"), F.struct(text_start.alias("start"), F.length("text").alias("length")))
    windows = (
        placed.withColumn("target", target).groupBy("conv_id", "window")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "rendered"))).alias("parts"), F.sort_array(F.collect_list("target")).alias("targets"),
            F.count_if("repeated").alias("n_history"), F.first(F.when(~F.col("repeated"), F.col("system")), True).alias("system"), F.min("n").alias("first_n"),
        )
        .withColumn("opens", F.when((F.col("first_n") > 1) & F.col("system").isNotNull(), _rendered(F.lit("system"), F.col("system"))).otherwise(""))
    )
    return windows.select(
        "conv_id", "window", F.concat("opens", F.array_join("parts.rendered", "")).alias("formatted"),
        (F.col("n_history") + (F.length("opens") > 0).cast("int")).alias("n_repeated"),
        F.transform("targets", lambda t: F.struct((t["start"] + F.length("opens")).alias("start"), t["length"].alias("length"))).alias("targets"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations again, from formatted windows: `conv_id`, `turns` (array of `role` and
    `text`, each turn once, in order), `targets` (the texts under the loss mask, in order) and
    `formatted_chars`."""
    literal = lambda s: r"\Q" + s + r"\E"
    shown = F.slice(F.split("formatted", literal(START)), F.col("n_repeated") + 2, F.greatest(F.size(F.split("formatted", literal(START))), F.lit(1)))

    def turn(part: Column) -> Column:
        halves = F.split(part, literal(ROLE_END))
        return F.struct(unescape(halves[0]).alias("role"), unescape(F.substring_index(halves[1], END, 1)).alias("text"))

    def target(t: Column) -> Column:
        return unescape(F.substring(F.col("formatted"), t["start"] + 1, t["length"]))

    read = windows.select("conv_id", "window", F.transform(shown, turn).alias("turns"), F.transform("targets", target).alias("texts"), F.length("formatted").alias("chars"))
    ordered = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "texts"))).alias("w"), F.sum("chars").alias("formatted_chars"))
    return ordered.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.texts").alias("targets"), "formatted_chars")
