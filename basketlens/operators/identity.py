"""Finding people registered under several customer ids, whatever was misspelt.

Records that may be the same person are brought together by keys that survive a change or two: one end of the name with
a birth date lacking one digit, or the birth date with one end of the name lacking a letter.  How much each kind of
agreement says is learned from the pairs themselves, by expectation maximisation over the two kinds of pairs there are:
the same person and different people (Fellegi and Sunter's model of record linkage).
"""

from __future__ import annotations

import unicodedata
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import read_birth_date
from basketlens.operators.components import linked_groups
from basketlens.session import cut_lineage

#: How often each level of disagreement is expected in pairs of one person and of different people, before learning.
_SAME_PERSON = {"name": (0.6, 0.25, 0.14, 0.01), "born": (0.8, 0.19, 0.01), "gender": (0.8, 0.15, 0.05)}
_DIFFERENT = {"name": (0.001, 0.004, 0.015, 0.98), "born": (0.3, 0.6, 0.1), "gender": (0.45, 0.1, 0.45)}
_EXPECTATION_WEIGHT = 20  # pairs
_END_LETTERS = 20  # of each end of a name that keys read


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters with an accent, and the same letters without it."""
    bases = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)}
    bases |= dict(zip("łøđßæœ", "lodsao"))  # these have no decomposition
    bases = {letter: base for letter, base in bases.items() if letter.islower() and base.isascii()}
    return "".join(bases), "".join(bases.values())


def _plain_name(name: Column) -> Column:
    """Lower-case words without accents and with single spaces between them."""
    letters = F.translate(F.regexp_replace(F.lower(name), r"\p{M}", ""), *_accent_table())
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def _lacking_one(text: Column, length: Column) -> Column:
    """``text`` with each of its first ``length`` letters left out in turn."""
    places = F.sequence(F.lit(1), F.greatest(length, F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def _keys(ends: Column, born: Column) -> Column:
    """Keys that two records share if at most two of their letters and digits differ, not all in different places."""

    open_days = F.array(*(F.overlay(born, F.lit("?"), F.lit(i)) for i in range(1, 9)))

    def of_end(end: Column) -> Column:
        start = F.substring(end, 1, _END_LETTERS)
        near = F.array_append(_lacking_one(start, F.length(start)), start)
        same_day = F.transform(near, lambda part: F.xxhash64(F.lit("day"), born, part))
        return F.concat(same_day, F.transform(open_days, lambda day: F.xxhash64(F.lit("end"), end, day)))

    return F.array_distinct(F.flatten(F.transform(ends, of_end)))


def _shared_keys(keyed: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose ``key`` others have as well, with their number ``n``.

    Every record has dozens of keys.  The size that Spark expects leaves that out, so without the hint it would collect
    all keys in the driver to broadcast them.
    """
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.hint("merge").join(sizes, "key")


def _pairs(keyed: DataFrame, most: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of records with a common key.

    Records that share a key with more than ``most`` others also need the rest of the name to be alike, and are then
    paired with the first of those only, as all of them are near each other.
    """
    shared = cut_lineage(_shared_keys(keyed))
    few = shared.where(F.col("n") <= most).select("key", "id")
    near = few.withColumnRenamed("id", "a").join(few.withColumnRenamed("id", "b"), "key").where("a < b").select("a", "b")
    near_names = F.flatten(F.array(*(
        F.array_append(_lacking_one(F.col(c), F.least(F.length(c), F.lit(2 * _END_LETTERS))), F.col(c)) for c in ("name", "swapped")
    )))
    finer = F.explode(F.array_distinct(F.transform(near_names, lambda part: F.xxhash64("key", part)))).alias("key")
    many = shared.where(F.col("n") > most).select("id", finer)
    firsts = many.groupBy("key").agg(F.min("id").alias("a"))
    return near.union(many.withColumnRenamed("id", "b").join(firsts, "key").where("a < b").select("a", "b")).distinct()


def _disagreement(a: str, b: str) -> dict[str, Column]:
    """Levels from 0, full agreement, up: letters of the name, digits of the birth date, gender."""
    names = [F.levenshtein(f"{a}.name", f"{b}.{name}", 2) for name in ("name", "swapped")]
    letters = F.least(*(F.when(n < 0, 3).otherwise(n) for n in names))
    digits = sum(F.when(F.substring(f"{a}.born", i, 1) != F.substring(f"{b}.born", i, 1), 1).otherwise(0) for i in range(1, 9))
    gender = F.when(F.col(f"{a}.gender") == F.col(f"{b}.gender"), 0).when(F.col(f"{a}.gender") != F.col(f"{b}.gender"), 2)
    return {"name": letters, "born": F.least(digits, F.lit(2)), "gender": gender.otherwise(1)}


def same_person_odds(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a pair is one person, for every pattern of disagreement levels, from the pairs' counts."""
    fields = list(_SAME_PERSON)
    same, different, share = dict(_SAME_PERSON), dict(_DIFFERENT), 0.1

    def odds(pattern: tuple[int, ...]) -> float:
        one = share * prod(same[f][level] for f, level in zip(fields, pattern))
        return one / (one + (1 - share) * prod(different[f][level] for f, level in zip(fields, pattern)))

    for _ in range(rounds):
        weights = {pattern: (n * odds(pattern), n * (1 - odds(pattern))) for pattern, n in patterns.items()}
        for kind, (rates, guess) in enumerate([(same, _SAME_PERSON), (different, _DIFFERENT)]):
            total = sum(w[kind] for w in weights.values()) + _EXPECTATION_WEIGHT
            for at, f in enumerate(fields):
                seen = [_EXPECTATION_WEIGHT * g for g in guess[f]]
                for pattern, w in weights.items():
                    seen[pattern[at]] += w[kind]
                rates[f] = tuple(s / total for s in seen)
        ones = sum(w[0] for w in weights.values())
        share = (ones + 1) / (sum(patterns.values()) + 10)
    return {pattern: odds(pattern) for pattern in patterns}


def customer_identity_links(customers: DataFrame, least_odds: float = 0.9, most: int = 100) -> DataFrame:
    """``cust_id`` and ``person_id``, the least id among all that are judged to be the same person, for every customer.

    ``customers`` has one record per ``cust_id`` with ``cust_name``, ``cust_dob`` and ``gender``.  Records without a
    name or a readable birth date are linked to none.  Pairs are linked if the learned probability that they are one
    person is at least ``least_odds``.
    """
    name, born = _plain_name(F.col("cust_name")), F.date_format(read_birth_date("cust_dob"), "yyyyMMdd")
    gender = F.upper(F.trim("gender"))
    records = customers.select(
        "cust_id", name.alias("name"), born.alias("born"), F.when(gender.isin("F", "M"), gender).alias("gender")
    ).where("name != '' and born is not null and cust_id is not null")
    # Equal records are one from here on, however many there are.
    alike = cut_lineage(records.groupBy("name", "born", "gender").agg(F.min("cust_id").alias("id"), F.count(F.lit(1)).alias("n")))
    copies = records.join(alike.where("n > 1").select("id", "name", "born", F.col("gender").alias("g")), ["name", "born"])
    copies = copies.where(F.col("gender").eqNullSafe(F.col("g")) & (F.col("cust_id") != F.col("id")))

    words = F.split("name", " ")
    alike = alike.select("id", "name", "born", "gender", words.alias("words"))
    first, last = F.element_at("words", 1), F.element_at("words", -1)
    swapped = F.array_join(F.concat(F.array(last), F.slice("words", 2, F.greatest(F.size("words") - 2, F.lit(0))), F.array(first)), " ")
    alike = alike.withColumn("swapped", F.when(F.size("words") > 1, swapped).otherwise(F.col("name")))
    keys = _keys(F.array_distinct(F.array(first, last)), F.col("born"))
    pairs = _pairs(alike.select("id", "name", "swapped", F.explode(keys).alias("key")), most)

    found = pairs.join(alike.alias("x"), F.col("a") == F.col("x.id")).join(alike.alias("y"), F.col("b") == F.col("y.id"))
    found = cut_lineage(found.select("a", "b", *(level.alias(f) for f, level in _disagreement("x", "y").items())))
    patterns = found.groupBy(*_SAME_PERSON).count().collect()  # at most 36 rows
    odds = same_person_odds({tuple(p)[:-1]: p["count"] for p in patterns})
    linked = [pattern for pattern, value in odds.items() if value >= least_odds]
    same = F.struct(*_SAME_PERSON).isin([F.struct(*map(F.lit, pattern)) for pattern in linked]) if linked else F.lit(False)
    links = found.where(same).select("a", "b").union(copies.select("id", "cust_id"))
    persons = linked_groups(links).select(F.col("node").alias("cust_id"), F.col("first").alias("person_id"))
    return customers.select("cust_id").join(persons, "cust_id", "left").select(
        "cust_id", F.coalesce("person_id", "cust_id").alias("person_id")
    )
