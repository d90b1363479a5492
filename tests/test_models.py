import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow.plans import session_anomalies


def test_bot_session_scores_highest(spark, sf001):
    from ledgerflow.sources.tables import read_named

    scores = session_anomalies.anomaly_scores(read_named(spark, sf001, "game_rounds"))
    top = scores.orderBy(F.desc("bot_score")).first()
    biggest = scores.orderBy(F.desc("rounds")).first()
    assert top.session_id == biggest.session_id
    assert scores.count() == read_named(spark, sf001, "game_rounds").where(
        F.col("session_id").isNotNull() & F.col("created_at").isNotNull()).select("session_id").distinct().count()
