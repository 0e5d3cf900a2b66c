"""Comparing names must not need a whole table of their variants in memory."""

from tallyspark.operators.lookalikes import sharing_remainders


def test_name_variants_are_not_sent_to_every_task(spark, capsys):
    names = spark.sql("SELECT struct(id AS k) AS key, name FROM VALUES (1L, 'ama'), (2L, 'amma'), (3L, 'kofi') t(id, name)")
    pairs = sharing_remainders(names, 1)
    assert [(r.a.k, r.b.k) for r in pairs.collect()] == [(1, 2)]
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
