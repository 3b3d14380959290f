"""Worked examples for the sketch and shape operators, with odd rows."""

from __future__ import annotations

from kestrel.operators import shapes as H

KEY = "1234567890123456"


def _row(country, recognized, ts, x, y, key=KEY, word="cat", drawing=None):
    return (key, word, country, ts, recognized, drawing if drawing is not None else [[[x, 5], [y, 6]]])


def _shapes(spark):
    shapes = spark.createDataFrame(
        [("1", "cat", "US"), ("2", "cat", "US"), ("3", "cat", "US"), ("4", "cat", "DE"), ("5", "cat", "DE")],
        "key_id string, word string, countrycode string",
    )
    stats = spark.createDataFrame(
        [("1", "cat", "True", "4"), ("2", "cat", "True", ""), ("3", "cat", "False", "3"),
         ("4", "cat", "False", "6"), ("5", "cat", "False", "2"), ("5", "cat", "False", "2"),
         ("6", "cat", "maybe", "1"), ("7", "cat", " true ", "4.0")],
        "key_id string, word string, recognized string, Total_Strokes string",
    )
    return shapes, stats


def test_mean_strokes_both_readings(spark):
    _, stats = _shapes(spark)
    lit = {r[0]: r[1] for r in H.shape_mean_strokes(stats).collect()}
    cor = {r[0]: r[1] for r in H.shape_mean_strokes_corrected(stats).collect()}
    # the ' true ' row with '4.0' strokes joins the recognized group with a missing count
    assert lit == {True: round(4 / 3, 5), False: 3.25}
    assert cor == {True: 4.0, False: 3.66667}


def test_unrecognized_by_country_both_readings(spark):
    shapes, stats = _shapes(spark)
    lit = sorted(tuple(r) for r in H.shape_unrecognized_by_country(shapes, stats, "cat", 6).collect())
    cor = sorted(tuple(r) for r in H.shape_unrecognized_by_country_corrected(shapes, stats, "cat", 6).collect())
    assert lit == [("DE", 2), ("US", 1)]
    assert cor == [("DE", 1), ("US", 1)]


def test_empty_word_gives_two_zero_rows(spark):
    _, stats = _shapes(spark)
    assert sorted(tuple(r) for r in H.shape_mean_strokes(stats, "nothing").collect()) == [(False, 0.0), (True, 0.0)]
