"""Run one text operator with default settings on a Parquet table and write the result to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleettrail.llm import bpe, quality_classifier
from fleettrail.llm.decontamination import find_contamination
from fleettrail.llm.quality_rules import apply_quality_rules
from fleettrail.llm.simhash import drop_near_duplicates
from fleettrail.llm.substring_dedup import remove_repeated_passages
from fleettrail.llm.suffix_dedup import remove_repeated_bytes
from fleettrail.llm.token_shards import write_token_shards
from fleettrail.llm.url_filter import filter_urls
from fleettrail.llm.warc import write_archive
from fleettrail.runtime.session import get_session


def judge(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add repetition metrics and the result of the quality rules."""
    return apply_quality_rules(docs)


def fit_quality(docs: DataFrame, args: Namespace) -> None:
    """Fit and save a quality model from a table of labels."""
    model = quality_classifier.fit_quality_model(
        docs, docs.sparkSession.read.parquet(args.labels)
    )
    quality_classifier.save_quality_model(docs.sparkSession, model, args.output)


def score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents with a saved quality model."""
    model = quality_classifier.load_quality_model(docs.sparkSession, args.model)
    return quality_classifier.score_quality(docs, model)


def drop_near_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove exact and near duplicates of earlier paragraphs and passages."""
    return remove_repeated_passages(docs)


def cut_bytes(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence."""
    return remove_repeated_bytes(docs)


def find_benchmark(docs: DataFrame, args: Namespace) -> DataFrame:
    """Flag contaminated passages using a table of benchmark items."""
    return find_contamination(docs, docs.sparkSession.read.parquet(args.benchmark))


def judge_urls(captures: DataFrame, args: Namespace) -> DataFrame:
    """Check capture URLs against a table of dated filter list entries."""
    return filter_urls(captures, captures.sparkSession.read.parquet(args.entries))


def encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add byte-level BPE token IDs using a .tiktoken file."""
    return bpe.encode_texts(docs, args.ranks)


def decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add the bytes decoded from BPE token IDs."""
    return bpe.decode_ids(rows, args.ranks)


def write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write wavelet-matrix shards of token IDs using a tokenizer.json."""
    write_token_shards(docs, args.output, args.tokenizer, args.end_id)


def write_warc(pages: DataFrame, args: Namespace) -> None:
    """Write pages as an indexed WARC archive."""
    write_archive(pages, args.output)


# Maps each job to its required options and their types, in addition to --input and --output.
_JOBS = {
    judge: {},
    fit_quality: {"labels": str},
    score_quality: {"model": str},
    drop_near_copies: {},
    cut_passages: {},
    cut_bytes: {},
    find_benchmark: {"benchmark": str},
    judge_urls: {"entries": str},
    encode: {"ranks": str},
    decode: {"ranks": str},
    write_tokens: {"tokenizer": str, "end-id": int},
    write_warc: {},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m fleettrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for name, option_type in {"input": str, "output": str, **options}.items():
            job_parser.add_argument(f"--{name}", required=True, type=option_type)
    args = parser.parse_args(argv)
    result = args.job(
        get_session(f"fleettrail {args.job.__name__}").read.parquet(args.input), args
    )
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
