"""CLI that runs one operator on a Parquet table and writes the result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tidegauge.llm.bpe import encode_texts
from tidegauge.llm.exact import drop_exact_duplicates
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.packing import assemble_sequences, pack_documents
from tidegauge.llm.pii import mask_personal_data
from tidegauge.llm.quality import keep_quality
from tidegauge.llm.simhash import drop_near_duplicates
from tidegauge.llm.substrings import remove_repeated_passages
from tidegauge.llm.token_files import write_tokens
from tidegauge.llm.urls import filter_urls
from tidegauge.session import build_session

TEXT_STEPS = {
    "quality": keep_quality,
    "exact-dedup": drop_exact_duplicates,
    "near-dedup": drop_near_duplicates,
    "substring-dedup": remove_repeated_passages,
    "mask": mask_personal_data,
    "licenses": scan_licenses,
    "urls": filter_urls,
}
TOKEN_STEPS = ("byte-bpe", "token-files", "pack")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected step with its default settings."""
    parser = ArgumentParser(
        prog="python -m tidegauge.llm", description="Prepare a text corpus."
    )
    parser.add_argument("step", choices=[*TEXT_STEPS, *TOKEN_STEPS])
    parser.add_argument("--input", required=True, help="a Parquet table")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--vocabulary", help="the tokenizer's file, for the steps that make tokens"
    )
    parser.add_argument(
        "--end-id", type=int, default=1, help="the id that ends each document"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    args = parser.parse_args(argv)
    if args.step in TOKEN_STEPS and not args.vocabulary:
        parser.error(f"{args.step} needs --vocabulary")

    input_df = build_session(f"tidegauge {args.step}").read.parquet(args.input)
    if args.step == "token-files":
        write_tokens(input_df, args.output, args.vocabulary, args.end_id)
    elif args.step == "byte-bpe":
        encode_texts(input_df, args.vocabulary).write.parquet(args.output)
    elif args.step == "pack":
        pieces_df = pack_documents(input_df, args.vocabulary, args.end_id)
        assemble_sequences(pieces_df, args.pad_id).write.parquet(args.output)
    else:
        TEXT_STEPS[args.step](input_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
