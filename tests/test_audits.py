import pytest
from farebox.queries import audits as QA


def test_duplicate_versions_take_one_shuffle(spark, small_dir, capsys):
    QA.duplicate_trip_versions(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
