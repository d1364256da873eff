"""Training examples from preferred and rejected conversations: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _clean(turns: str) -> Column:
    """Turns without NULLs, whose texts can't be taken for markers of the format."""

    def text(turn: Column, name: str, default: str) -> Column:
        return F.replace(F.coalesce(turn[name], F.lit(default)), F.lit("<|"), F.lit("< |"))

    given = F.filter(F.coalesce(F.col(turns), F.array()), lambda t: t.isNotNull())
    return F.transform(given, lambda t: F.struct(text(t, "role", "user").alias("role"), text(t, "text", "").alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(END))), "")


def _trained(turns: Column) -> Column:
    """The spans [start, end) of the rendered turns that a model learns: what assistants say, end marker included."""
    size = F.transform(turns, lambda t: F.length(_header(t)) + F.length(t["text"]) + len(END))
    spans = F.transform(
        turns,
        lambda t, k: F.struct(
            t["role"].alias("role"),
            (F.aggregate(F.slice(size, 1, k), F.lit(0), lambda a, b: a + b) + F.length(_header(t))).alias("start"),
            F.aggregate(F.slice(size, 1, k + 1), F.lit(0), lambda a, b: a + b).alias("end"),
        ),
    )
    return F.transform(F.filter(spans, lambda s: s["role"] == "assistant"), lambda s: F.struct(s["start"], s["end"]))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Replace ``chosen`` and ``rejected`` (arrays of role and text) by prompt and completions.

    prompt holds the turns with which both begin, rendered once; chosen and rejected become
    the rest of each, and chosen_trained and rejected_trained their spans to learn from. Equal
    conversations give two empty completions, and so do missing ones, which count as empty.
    Other columns stay, except for earlier ones with the added names.
    """
    added = ("prompt", "shared_turns", "chosen_trained", "rejected_trained")
    rows = pairs.drop(*added).withColumns({"chosen": _clean("chosen"), "rejected": _clean("rejected")})
    differ = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    rows = rows.withColumn("shared_turns", F.when(differ == 0, F.size("chosen")).otherwise(differ - 1).cast("int"))
    rows = rows.withColumn("prompt", _rendered(F.slice("chosen", F.lit(1), F.col("shared_turns"))))
    rest = {c: F.slice(c, F.col("shared_turns") + 1, F.size(c)) for c in ("chosen", "rejected")}
    rows = rows.withColumns(rest)
    rows = rows.withColumns({f"{c}_trained": _trained(F.col(c)) for c in rest})
    return rows.withColumns({c: _rendered(F.col(c)) for c in rest})
