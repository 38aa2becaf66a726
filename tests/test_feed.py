"""Loading delivered CSV feed files: record splitting, quoting, NULL versus '', failures."""

import csv
import io

import pytest

from conftest import data_root
from kibble import jobs
from kibble.schema import FEED_COLUMNS
from kibble.sources.tables import TableStore
from kibble.plans.refresh import load_staging

HEADER = ",".join(FEED_COLUMNS)


def record(i, **fields):
    """One feed record: field 1 is the id, every other field its column name unless overridden."""
    values = [str(i)] + [fields.get(c, c) for c in FEED_COLUMNS[1:]]
    return ",".join(values)


def files_df(spark, files):
    import datetime
    rows = [(name, datetime.datetime(2026, 1, 1 + n), content) for n, (name, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, content string")


def test_failed_load_leaves_the_old_staging_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    good = "\n".join([HEADER, record(1), record(2)]) + "\n"
    assert load_staging(files_df(spark, [("a.csv", good)]), store) == 2
    bad = "\n".join([HEADER, record(1), "1,2"]) + "\n"
    with pytest.raises(Exception):
        load_staging(files_df(spark, [("b.csv", bad)]), store)
    assert store.read("staging").count() == 2


def _python_csv(content):
    """Brute force: Python's csv module, unquoted empty fields as None."""
    reader = csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL)
    rows = list(reader)[1:]
    return [tuple([None if r[0] in (None, "") else int(r[0])] + r[1:]) for r in rows]


def _text_key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed_matches_python_csv(spark, folder):
    files = jobs.read_table(spark, str(data_root() / folder), "feed_csv_files")
    expected = []
    for row in files.select("content").toLocalIterator():
        expected += _python_csv(row["content"])
    got = [tuple(r) for r in jobs.feed_csv_load(spark, str(data_root() / folder)).drop("staging_id").collect()]
    assert sorted(got, key=_text_key) == sorted(expected, key=_text_key)
