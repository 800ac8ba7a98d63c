"""Broken links are counted, and the rows that break them are set aside with what they break."""

from pyspark.sql import functions as F

from agrolens.plans import integrity


def test_orphans_are_counted_and_set_aside(spark, tmp_path):
    facts = {
        "sold": spark.createDataFrame([(1, "a", "x"), (2, "A", "x"), (3, None, "z"), (4, "b", "y "), (5, "b", "z")], "id long, c string, p string"),
        "seen": spark.createDataFrame([], "id long, c string"),
    }
    dims = {"customers": spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string"), "products": spark.createDataFrame([("x",), ("y",)], "p string")}
    links = {("customers", "sold"): "c", ("products", "sold"): "p", ("customers", "seen"): "c"}
    got = {(r.dimension, r.fact): tuple(r)[2:] for r in integrity.check_links(facts, dims, links, str(tmp_path)).collect()}
    assert got == {
        ("customers", "sold"): ("c", 5, 1, 1, 1, 1), ("products", "sold"): ("p", 5, 0, 3, 2, 0), ("customers", "seen"): ("c", 0, 0, 0, 0, 1),
    }
    aside = spark.read.parquet(str(tmp_path / "sold"))
    breaks = {r.id: r.breaks for r in aside.select("id", F.expr("transform(breaks, b -> concat(b.dimension, ':', b.key))").alias("breaks")).collect()}
    assert breaks == {2: ["customers:A"], 3: ["products:z"], 4: ["products:y "], 5: ["products:z"]}
