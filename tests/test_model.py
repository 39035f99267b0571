from pyspark.sql import functions as F

from paddock.plans import model
from paddock.sources.tables import Tables


def test_model_beats_mean_on_held_out_races(spark, sf001):
    t = Tables(spark, sf001)
    rows = model.training_rows(t.results, t.races, t.entries, t.snapshots)
    out = model.finish_position_model(rows)
    train_mean = rows.where(~model.held_out(rows)).agg(F.avg("finish_position")).first()[0]
    m = out.agg(F.avg(F.abs(F.col("predicted_position") - F.col("finish_position"))).alias("mae"),
                F.avg(F.abs(F.lit(train_mean) - F.col("finish_position"))).alias("base"),
                F.count(F.lit(1)).alias("n")).first()
    assert m.n > 0
    assert m.mae < m.base
    # held-out races never appear in training
    assert out.join(rows.where(~model.held_out(rows)), "race_id", "left_semi").count() == 0
