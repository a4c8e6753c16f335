"""Properties: answers do not depend on input order or partitioning; lists stay bounded;
typed tables survive a round trip through delivered text."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.credits import costar_pairs, rated_credit_rows
from marquee.plans import profiles as P
from marquee.plans import rankings as R
from marquee.sources.delivered import DATASET_FIELDS, parse_dataset
from marquee.tables import TABLE_OF_DATASET, TYPED_SCHEMAS, Tables
from tests.conftest import normalize


def rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def shuffled(df, n, seed):
    return df.orderBy(F.rand(seed)).repartition(n)


@pytest.mark.parametrize("n,seed", [(1, 1), (7, 2), (23, 3)])
def test_answers_survive_reordering_and_repartitioning(spark, sf001, n, seed):
    t = Tables(spark, sf001)
    titles, ratings = shuffled(t.title_basics, n, seed), shuffled(t.title_ratings, n, seed + 10)
    principals, people = shuffled(t.title_principals, n, seed + 20), shuffled(t.name_basics, n, seed + 30)
    assert rows(R.top_genres(titles)) == rows(R.top_genres(t.title_basics))
    assert rows(R.season_hits(titles, ratings)) == rows(R.season_hits(t.title_basics, t.title_ratings))
    assert rows(R.actor_ranking(principals, people)) == rows(R.actor_ranking(t.title_principals, t.name_basics))
    got = P.actor_pages(people, principals, titles, ratings, 2021)
    want = P.actor_pages(t.name_basics, t.title_principals, t.title_basics, t.title_ratings, 2021)
    assert rows(got) == rows(want)


def test_lists_are_bounded_and_pairs_have_two_people(spark, sf001):
    t = Tables(spark, sf001)
    rated = rated_credit_rows(t.name_basics, t.title_principals, t.title_basics, t.title_ratings)
    assert P.actor_hits(rated).where(F.size("hits") > 10).count() == 0
    assert P.generation_top(rated).where(F.size("generation") > 10).count() == 0
    assert costar_pairs(t.name_basics, t.title_principals).where(F.col("nconst") == F.col("costar")).count() == 0


def as_text(col, data_type):
    """A typed column written back as one delivered text field."""
    t = data_type.simpleString()
    c = F.col(col)
    if t == "boolean":
        text = F.when(c, F.lit("1")).when(~c, F.lit("0"))
    elif t.startswith("array"):
        text = F.array_join(c, ",")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def representable(dataset):
    """Rows whose text form reads back to the same values: no tab, comma or line break
    inside a field, no empty text or empty list, no null list item."""
    conds = []
    for f in TYPED_SCHEMAS[dataset].fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if t == "string":
            conds.append(c.isNull() | (~c.rlike("[\t\n\r]") & (c != "") & (c != "\\N")))
        elif t.startswith("array"):
            conds.append(c.isNull() | ((F.size(c) > 0) & ~F.exists(
                c, lambda x: x.isNull() | x.rlike("[,\t\n\r]") | (x == "") | (x == "\\N"))))
    cond = F.lit(True)
    for x in conds:
        cond = cond & x
    return cond


@pytest.mark.parametrize("dataset", list(DATASET_FIELDS))
def test_typed_tables_round_trip_through_text(spark, sf001, dataset):
    table = spark.read.parquet(f"{sf001}/{TABLE_OF_DATASET[dataset]}.parquet").where(representable(dataset))
    fields = DATASET_FIELDS[dataset]
    schema = {f.name: f.dataType for f in TYPED_SCHEMAS[dataset].fields}
    lines = table.select(
        F.lit(dataset).alias("dataset"),
        F.lit("round-trip.tsv").alias("file_path"),
        F.lit(2).alias("line_no"),
        F.concat_ws("\t", *[as_text(name, schema[name]) for name in fields]).alias("line"),
    )
    back = parse_dataset(lines, dataset)
    assert rows(back) == rows(table.select(*[f.name for f in TYPED_SCHEMAS[dataset].fields]))
    assert back.count() > 0.9 * spark.read.parquet(f"{sf001}/{TABLE_OF_DATASET[dataset]}.parquet").count()
