"""Names that are nearly the same: at most two single-character edits apart.

A name cut into three parts keeps at least one of them unchanged under two edits, and
moves it by at most two places.  So only names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def name_form(name: Column | str) -> Column:
    """A name's words in lower case and fixed order; ``''`` for a name without letters."""
    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return F.array_join(F.array_sort(words), " ")


def _parts(forms: DataFrame, name: str, shifts: range) -> DataFrame:
    """Parts of each form, as names of every ``length`` in reach would have them."""
    size = F.length(name)
    reach = F.lit(shifts[-1])
    cut = forms.select(name, F.explode(F.sequence(F.greatest(size - reach, F.lit(1)), size + reach)).alias("length"))
    cut = cut.select("*", F.explode(F.array(*map(F.lit, range(EDITS + 1)))).alias("part"))
    start, end = [F.floor((F.col("part") + n) * F.col("length") / (EDITS + 1)).cast("int") for n in (0, 1)]
    cut = cut.withColumns({"start": start, "size": end - start})
    moved = cut.withColumn("start", F.explode(F.array(*[F.col("start") + n for n in shifts])))
    inside = (F.col("start") >= 0) & (F.col("start") + F.col("size") <= size)
    return moved.where(inside).select(name, "length", "part", F.substring(name, F.col("start") + 1, F.col("size")).alias("text")).distinct()


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``form, distance, ids`` for each form of ``names`` with a known one in reach.

    ``names`` has the column ``form``, ``known`` has ``form`` and ``id``.  ``ids`` are all
    ids with a form at the smallest distance, ascending.  Empty forms match nothing.
    """
    given = names.where("form <> ''").select("form").distinct()
    known = known.where("form <> ''").select(F.col("form").alias("other"), "id").distinct()
    places = ["length", "part", "text"]
    there = _parts(known.select("other").distinct(), "other", range(1))
    pairs = _parts(given, "form", range(-EDITS, EDITS + 1)).join(there, places).select("form", "other").distinct()
    near = pairs.withColumn("distance", F.levenshtein("form", "other", EDITS)).where("distance >= 0")
    by_distance = near.join(known, "other").groupBy("form", "distance").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return by_distance.groupBy("form").agg(F.min(F.struct("distance", "ids")).alias("best")).select("form", "best.*")
