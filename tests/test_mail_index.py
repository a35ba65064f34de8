"""Searching mail by its index gives what a search through all texts gives. The extra messages are made up for the tests."""

import datetime as dt

import pytest

from hospark.plans.mail import keyword_mail
from hospark.sources.mail import parse_mail
from hospark.sources.mail_index import candidates, find_mail, index_mail
from hospark.sources.mail_store import read_stored
from hospark.sources.tables import read_table
from tests.mailfixtures import message

WORDS = ["icra", "İcra", "ICRA", "gündəlik", "a", "", "ə@", "received: ", "no such word", "aaa", "\U0001f600 ok"]


@pytest.fixture(scope="module")
def archive(spark, sf001):
    made_up = [(f"made-up/{n}.eml", message("A <a@x.org>", subject, "Tue, 05 Mar 2024 09:30:00 +0400"), dt.datetime(2024, 1, 1))
               for n, subject in enumerate(["aaaa", "aa", "\U0001f600 ok \U0001f600", "icr", "i c r a"])]
    made_up.append(("made-up/broken.eml", b"\x00icra", dt.datetime(2024, 1, 1)))
    return read_table(spark, sf001, "mail_archive").select("path", "raw", "file_mtime").unionByName(
        spark.createDataFrame(made_up, "path string, raw binary, file_mtime timestamp_ntz"))


@pytest.fixture(scope="module")
def index(spark, archive, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("index"))
    index_mail(archive.where("path like '%1%'"), folder)
    index_mail(archive, folder)
    return folder


@pytest.mark.parametrize("word", WORDS)
def test_search_equals_a_full_scan(spark, archive, index, word):
    want = keyword_mail(parse_mail(archive), word).collect()
    assert keyword_mail(find_mail(spark, index, word), word).collect() == want


def test_only_candidates_are_read(spark, archive, index):
    assert candidates(spark, index, "no such word").count() == 0
    assert 0 < candidates(spark, index, "icra").count() < archive.count() / 2
    assert "dynamicpruning" in find_mail(spark, index, "icra")._jdf.queryExecution().toString()


def test_indexing_again_adds_nothing(spark, archive, index):
    sizes = [read_stored(spark, index, t).count() for t in ("grams", "texts")]
    index_mail(archive, index)
    assert [read_stored(spark, index, t).count() for t in ("grams", "texts")] == sizes
    assert sizes[1] == archive.count()
