"""Run one corpus operator: read Parquet tables, and publish the result as OUTPUT/<job>."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from karmalens.llm import decontamination, mixing, ppm, quality, substring_dedup
from karmalens.llm.chat_format import format_chats
from karmalens.llm.exact_dedup import drop_exact_duplicates
from karmalens.llm.frames import WRITE_SETTINGS
from karmalens.llm.gram_counts import score
from karmalens.llm.licenses import scan_licenses
from karmalens.llm.near_dedup import DEFAULT_SIMILARITY, drop_near_duplicates
from karmalens.llm.shingles import NearDuplicateConfig
from karmalens.llm.url_filter import apply_url_rules
from karmalens.session import get_session, overridden
from karmalens.sources.outputs import publish_parquet


def _run_quality_filter(
    documents: DataFrame, labels: DataFrame, margin: float = quality.MARGIN
) -> DataFrame:
    """Keep documents that resemble those labeled high quality."""
    scores_df = quality.score_quality(
        documents, quality.select_trusted_ids(labels), margin=margin
    )
    return quality.filter_by_quality(documents, scores_df)


def _run_exact_dedup(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(documents)


def _run_near_dedup(
    documents: DataFrame, threshold: float = DEFAULT_SIMILARITY.threshold
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(documents, NearDuplicateConfig(threshold))


def _run_substring_dedup(
    documents: DataFrame, min_bytes: int = substring_dedup.MIN_BYTES
) -> DataFrame:
    """Remove substrings that appear in an earlier document, and list their spans."""
    return substring_dedup.remove_duplicate_substrings(documents, min_bytes)


def _run_decontamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = decontamination.ERROR_RATE,
    passage_words: int = decontamination.PASSAGE_WORDS,
) -> DataFrame:
    """Drop documents that contain benchmark items."""
    items = decontamination.expand_with_passages(benchmark, passage_words)
    return decontamination.drop_contaminated(documents, items, error_rate)


def _run_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = mixing.MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Downsample or upsample documents using a table of source and weight."""
    return mixing.mix_sources(documents, weights, share, max_epochs, seed)


def _run_scoring(
    documents: DataFrame, training: DataFrame, order: int = ppm.DEFAULT_ORDER
) -> DataFrame:
    """Score each distinct document with a byte-level PPM model fitted on the training documents."""
    scores_df = score(documents, ppm.train_ppm(training, order))
    return scores_df.selectExpr("key.doc_id", "n_grams AS n_symbols", "log10_prob")


def _run_license_scan(documents: DataFrame) -> DataFrame:
    """List the license notices in each document, with their spans."""
    return scan_licenses(documents)


def _run_url_filter(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Evaluate each page's URL against a rules table of verdict, host and path."""
    return apply_url_rules(pages, rules, default)


def _run_chat_formatting(conversations: DataFrame) -> DataFrame:
    """Format conversations as segments with loss flags."""
    return format_chats(conversations)


# A job's DataFrame parameters become positional CLI arguments, and the rest become options.
_JOBS = {
    "quality": _run_quality_filter,
    "exact-dedup": _run_exact_dedup,
    "near-dedup": _run_near_dedup,
    "cut-repeats": _run_substring_dedup,
    "decontaminate": _run_decontamination,
    "mix": _run_mix,
    "score": _run_scoring,
    "licenses": _run_license_scan,
    "urls": _run_url_filter,
    "chats": _run_chat_formatting,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print its output path."""
    args = vars(_build_parser().parse_args(argv))
    job_name = args.pop("job")
    output_dir = args.pop("output")
    spark = get_session(job_name)
    for param_name, parameter in inspect.signature(_JOBS[job_name]).parameters.items():
        if parameter.annotation is DataFrame:
            args[param_name] = spark.read.parquet(args[param_name])
    with overridden(spark, WRITE_SETTINGS):
        print(publish_parquet(_JOBS[job_name](**args), output_dir, job_name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m karmalens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in _JOBS.items():
        subparser = subparsers.add_parser(
            job_name, help=job.__doc__, description=job.__doc__
        )
        for param_name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation is DataFrame:
                subparser.add_argument(param_name, help="Parquet file or folder")
            else:
                subparser.add_argument(
                    f"--{param_name.replace('_', '-')}",
                    type=parameter.annotation,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument("output", help="folder to publish the result in")
    return parser
