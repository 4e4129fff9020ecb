"""Run a corpus job on a data directory: ``python -m cartage.llm JOB DATA_DIR NEW_OUTPUT_DIR``."""

import argparse

from cartage.llm.decontamination import benchmark_overlap
from cartage.llm.html_text import page_texts
from cartage.llm.licenses import license_mentions
from cartage.llm.mixing import source_mix
from cartage.llm.near_duplicates import near_duplicate_groups
from cartage.llm.passages import shared_passage_removal
from cartage.llm.quality import document_quality
from cartage.llm.repeated_strings import repeated_string_removal
from cartage.llm.sharding import shard_assignment
from cartage.llm.warc import archive_round_trip
from cartage.runtime import build_session, remove_scratch_folders

JOBS = {
    job.__name__: job
    for job in (
        archive_round_trip,
        page_texts,
        document_quality,
        license_mentions,
        near_duplicate_groups,
        repeated_string_removal,
        shared_passage_removal,
        benchmark_overlap,
        source_mix,
        shard_assignment,
    )
}


def main() -> None:
    """Run the selected job, write its result as Parquet and clean up its scratch tables."""
    jobs_help = "\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "cartage.llm", epilog=jobs_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "data", help="folder with the tables documents, pages, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args()
    with build_session(name=f"cartage {options.job}") as spark:
        try:
            JOBS[options.job](spark, options.data).write.parquet(options.output)
        finally:
            remove_scratch_folders(spark)


if __name__ == "__main__":
    main()
