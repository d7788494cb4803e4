"""People found again under other customer ids, on misspelt copies of customers made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from basketlens.operators.components import linked_groups
from basketlens.operators.dedupe import latest_per_key
from basketlens.operators.identity import _shared_keys, customer_identity_links, same_person_odds

SCHEMA = "cust_id string, cust_name string, cust_dob string, gender string"


def _misspelt(draw, name, born, gender):
    """One or two changes of a record: a letter, the order of names, accents, a digit of the birth date, the gender."""
    changed = (name, born, gender)
    while changed == (name, born, gender):
        for _ in range(draw.choice([1, 2])):
            at, kind = draw.randrange(len(name) - 1), draw.randrange(7)
            if kind == 0:
                name = name[:at] + name[at + 1 :]
            elif kind == 1:
                name = name[:at] + draw.choice("aeinorst") + name[at + 1 :]
            elif kind == 2:
                name = name[:at] + name[at + 1] + name[at] + name[at + 2 :]
            elif kind == 3:
                name = " ".join(reversed(name.split()))
            elif kind == 4:
                name = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
            elif kind == 5:
                gender = None
            else:
                while True:
                    digit = draw.choice([0, 1, 2, 3, 5, 6, 8, 9])
                    other = born[:digit] + str(draw.randrange(10)) + born[digit + 1 :]
                    try:
                        if other != born and dt.date.fromisoformat(other).year > 1900:
                            born = other
                            break
                    except ValueError:
                        pass
    return name, born, gender


def test_misspelt_copies_are_found(spark, data_root):
    shoppers = latest_per_key(spark.read.parquet(f"{data_root}/sf0.01/shoppers.parquet"), ["cust_id"], "delivered_at")
    rows = [tuple(r) for r in shoppers.select(*SCHEMA.replace(" string", "").split(", ")).collect()]
    named = [r for r in rows if r[1] and len(r[1].split()) == 2 and len(r[2].strip()) == 10]
    draw = random.Random(11)
    originals = {f"copy{r[0]}": r for r in draw.sample(named, len(named) // 20)}
    copies = [(i, *_misspelt(draw, name, born.strip(), gender)) for i, (_, name, born, gender) in originals.items()]
    found = customer_identity_links(spark.createDataFrame(rows + copies, SCHEMA)).collect()
    person = {r.cust_id: r.person_id for r in found}
    assert len(found) == len(person) == len(rows) + len(copies)
    groups = {}
    for cust_id, person_id in person.items():
        groups.setdefault(person_id, set()).add(cust_id)
    assert all(person_id == min(ids) for person_id, ids in groups.items())
    again = sum(person[i] == person[r[0]] for i, r in originals.items())
    mixed = sum(bool(groups[person[i]] - {i, r[0]}) for i, r in originals.items())
    assert again >= 0.9 * len(originals) and mixed <= 0.02 * len(originals)


@pytest.mark.parametrize("most", [100, 1])
def test_records_that_many_share_or_nobody_can_match(spark, most):
    # A till that fills in the same name and day for everybody, then a lone misspelling of it and odd records.
    rows = [(f"t{i:03d}", " Test  CUSTOMER", "1900-01-01", None) for i in range(300)]
    rows += [("s", "Test Custmer", "1900-01-01", None), ("n1", None, "1990-01-01", "F"), ("n2", "  ", "1990-01-01", "F")]
    rows += [("n3", "Una Ulm", "unknown", "F"), ("n4", "Una Ulm", None, "F"), ("o", "Olga", "1990-01-01", "F")]
    found = {r.cust_id: r.person_id for r in customer_identity_links(spark.createDataFrame(rows, SCHEMA), most=most).collect()}
    assert found == {i: "s" if i[0] in "ts" else i for i, *_ in rows}
    assert customer_identity_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odds_follow_the_agreement():
    odds = same_person_odds({(0, 0, 0): 40, (1, 0, 0): 20, (0, 1, 1): 20, (3, 0, 2): 500, (3, 1, 0): 900})
    assert min(odds[0, 0, 0], odds[1, 0, 0], odds[0, 1, 1]) > 0.95 and max(odds[3, 0, 2], odds[3, 1, 0]) < 0.05


def test_groups_of_a_path_and_a_star(spark):
    links = [(f"{i:03d}", f"{i + 1:03d}") for i in range(40)] + [("x", f"y{i}") for i in range(9)] + [("z", "z")]
    groups = linked_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r.node: r.first for r in groups} == {n: "000" if n[0] == "0" else "z" if n == "z" else "x" for pair in links for n in pair}


def test_keys_are_never_collected_to_be_broadcast(spark):
    keyed = spark.range(1000).select("id", F.explode(F.array(F.lit(1), F.col("id"))).alias("key"))
    shared = _shared_keys(keyed)
    assert "Broadcast" not in shared._jdf.queryExecution().sparkPlan().toString()
    assert {r.key for r in shared.collect()} == {1}
