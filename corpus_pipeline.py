"""Pipeline that turns raw documents into the token ids of a clean training corpus.

Each stage consumes the full output of the previous one. Its result is written as Parquet to a shared directory and
read back, so executor loss never recomputes an earlier stage, and an interrupted run can be resumed.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightops.llm import stages
from flightops.session import build_session, new_work_dir
from flightops.sources.storage import StoragePath

log = logging.getLogger(__name__)

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("minhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("secret_scan", stages.redact_secrets),
    ("sentencepiece_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Return the token ids of the documents in ``sf_dir`` that pass every stage, with secrets redacted.

    Stage outputs are written to ``work``, by default a new directory under ``spark.checkpoint.dir``. Reusing the
    ``work`` directory of an earlier run resumes after its last completed stage.
    """
    work_dir = StoragePath(spark, work or new_work_dir(spark, "corpus"))
    _bind_work_dir(work_dir, StoragePath(spark, sf_dir))
    docs = stages.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        done_marker = work_dir / f"{name}.done"
        if not done_marker.exists():
            # Each attempt writes to its own directory, so partial output from an interrupted one is never read.
            attempt_dir = work_dir / f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(str(attempt_dir))
            done_marker.create_text(attempt_dir.name)
        docs = spark.read.parquet((work_dir / done_marker.read_text()).pattern)
        log.info("%s kept %d documents", name, docs.count())
    return docs


def _bind_work_dir(work: StoragePath, tables: StoragePath) -> None:
    """Bind a work directory to one corpus, so its stage outputs are never reused for another."""
    corpus_marker = work / "corpus.txt"
    if not corpus_marker.exists():
        corpus_marker.create_text(str(tables))
    if (bound_corpus := corpus_marker.read_text()) != str(tables):
        raise ValueError(f"{work} holds a run over {bound_corpus}, not over {tables}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the token ids",
    )
    parser.add_argument(
        "--work",
        metavar="FOLDER",
        help="for the stages' results; name it again to resume a run",
    )
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.tables, args.work).write.parquet(
        args.output
    )


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    main()
