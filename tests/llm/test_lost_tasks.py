"""Tests that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tests.llm.corpus import replace_random_words, random_text
from tests.support import assert_rows, create_df, collect_rows
from zonetrail.llm.archive_records import writing
from zonetrail.llm.documents import get_tokenizer_path
from zonetrail.llm.exact_dedup import exact_duplicates
from zonetrail.llm.jobs import PACKING_TOKENIZER
from zonetrail.llm.mixing import plan_mix
from zonetrail.llm.packing import pack_sequences
from zonetrail.llm.suffix_dedup import remove_duplicate_substrings

OPERATORS = {
    "exact": exact_duplicates,
    "mix": lambda docs: plan_mix(docs, (5, 2)),
    "repeats": lambda docs: remove_duplicate_substrings(docs, n_batches=1),
    "pack": lambda docs: pack_sequences(
        docs, get_tokenizer_path(PACKING_TOKENIZER), 1, 128
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_task_retries(spark, name):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 1)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost on purpose")
            yield batch.slice(1)

    rows = [
        (n, replace_random_words(random_text(80, n % 10), n % 3, n), f"source{n % 2}")
        for n in range(60)
    ]
    docs = create_df(spark, "doc_id long, text string, source string", rows).coalesce(2)
    assert_rows(
        OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema)),
        collect_rows(OPERATORS[name](docs)),
    )


def test_archive_writes_are_atomic(tmp_path):
    with pytest.raises(RuntimeError), writing(f"{tmp_path}/crawl.warc") as stream:
        stream.write(b"half")
        raise RuntimeError("lost on purpose")
    assert not list(tmp_path.glob("*.warc"))
    for _ in range(2):
        with writing(f"{tmp_path}/crawl.warc") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("*.warc")] == [b"whole"]
