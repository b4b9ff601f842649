"""Malformed rows and dates fail a job instead of being cut or guessed. The inputs are made up and malformed on purpose."""

from __future__ import annotations

import pytest

from starforge.functions import columns as C
from starforge.sources.tables import read_csv


def test_a_csv_row_with_surplus_fields_fails_and_a_short_one_is_padded(spark, tmp_path):
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text('a,b,c\n1,"x, ""y""\nz",3\n4\n5,,\n')
    bad.write_text("a,b,c\n1,2,3\n1,2,3,4\n")
    for multi_line in (True, False):
        for action in (lambda rows: rows.select("b").collect(), lambda rows: rows.count()):
            with pytest.raises(Exception) as error:
                action(read_csv(spark, str(bad), multi_line=multi_line))
            assert error.value.getCondition() in ("USER_RAISED_EXCEPTION", "FAILED_READ_FILE.NO_HINT")
        assert read_csv(spark, str(good)).select("b").count() == 3
    rows = [tuple(r) for r in read_csv(spark, str(good)).collect()]
    assert [(a, b or None, c or None) for a, b, c in rows] == [("1", 'x, "y"\nz', "3"), ("4", None, None), ("5", None, None)]


@pytest.mark.parametrize("text,valid", [
    ("2021-01-02", True), ("2021-01-02 00:00:00", True), ("2021-01-02T23:59:59.123Z", True), ("2021-01-02 10:30", True),
    ("2021-01-02 not a time", False), ("2021-01-02 24:00:00", False), ("2021-01-02 ", False), ("2021-02-30", False), ("2021-01-02 10:61", False),
])
def test_only_a_valid_time_may_follow_a_date(spark, text, valid):
    found = spark.createDataFrame([(text,)], "t string").select(C.iso_date("t").cast("string"))
    if valid:
        assert found.first()[0] == text[:10]
    else:
        with pytest.raises(Exception, match="invalid date"):
            found.collect()
