"""The corpus operators as commands. Each reads documents from Parquet and replaces the Parquet table at its output.

A failed run leaves the old output in place. Commands that write documents keep all their columns, so that one
command's output can be the next one's input.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from legwork.llm.credentials import find_credentials
from legwork.llm.exact_duplicates import drop_exact_duplicates
from legwork.llm.fingerprints import MAX_EDIT_RATIO, find_edited_copies
from legwork.llm.language import (
    Training,
    filter_by_language_score,
    train_language_model,
)
from legwork.llm.line_templates import TemplateRules, drop_boilerplate_lines
from legwork.llm.mixing import Recipe, mix_documents
from legwork.llm.near_duplicates import drop_near_duplicates
from legwork.llm.packing import assemble_sequences, pack_documents
from legwork.llm.sharding import write_shards
from legwork.llm.token_counts import longest_prefix_within, prefix_token_counts
from legwork.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from legwork.paths import StoragePath
from legwork.session import build_session
from legwork.sources.publishing import PARTITIONED, replacing, require_layout
from legwork.sources.tables import write_table

DEFAULT_HELP = "default: %(default)s"
TOKENIZER_HELP = (
    f"a byte-level BPE file; default: {DEFAULT_TOKENIZER_FILE} in $TOKENIZER_DIR"
)


@dataclass(frozen=True)
class Commands:
    """One method per command, whose docstring is its help text."""

    docs: DataFrame
    args: argparse.Namespace

    def keep_languages(self) -> None:
        """Learn the languages of labelled documents, and keep the documents that are in one of them."""
        labelled = (
            self.docs.sparkSession.read.parquet(self.args.labelled)
            if self.args.labelled
            else self.docs
        )
        model = train_language_model(
            labelled, Training(self.args.documents_per_language)
        )
        self._write(filter_by_language_score(self.docs, model, self.args.min_score))

    def exact_dedup(self) -> None:
        """Keep one document of each group of equal texts."""
        self._write(drop_exact_duplicates(self.docs))

    def near_dedup(self) -> None:
        """Keep one document of each class of near duplicates."""
        self._write(drop_near_duplicates(self.docs, self.args.threshold))

    def line_dedup(self) -> None:
        """Remove the lines whose template recurs across documents."""
        self._write(
            drop_boilerplate_lines(self.docs, TemplateRules(self.args.min_documents))
        )

    def fingerprint(self) -> None:
        """List each document's fingerprint and its class of copies that are a few edits apart."""
        self._write(
            find_edited_copies(self.docs, self.args.max_edits, self.args.max_share)
        )

    def scan_secrets(self) -> None:
        """List the places of secrets, and of the identifiers and endpoints that belong to them."""
        self._write(find_credentials(self.docs, self.args.reach))

    def count_tokens(self) -> None:
        """List each document's tokens, and how many of its code points fit within a budget."""
        fitting = longest_prefix_within(self.args.budget).alias("chars_within_budget")
        self._write(
            prefix_token_counts(self.docs, self.args.tokenizer).select(
                "doc_id", "n_tokens", fitting
            )
        )

    def mix(self) -> None:
        """Draw documents so that the sources' words are in set proportions."""
        weight = lit(self.args.other_weight)
        for source, value in self.args.weight:
            weight = when(col("source") == source, value).otherwise(weight)
        recipe = Recipe(
            self.args.share, self.args.max_epochs, self.args.shards, seed=self.args.seed
        )
        self._write(mix_documents(self.docs, weight, recipe))

    def shard(self) -> None:
        """Write one folder per shard, each with the corpus's mixture of sources."""
        target = StoragePath(self.docs.sparkSession, self.args.output)
        require_layout(target, PARTITIONED)
        with replacing(target) as beside:
            write_shards(self.docs, beside, self.args.shards, self.args.seed)

    def pack(self) -> None:
        """Tokenize the documents and cut them into sequences of a fixed length, padded with the end id."""
        pieces = pack_documents(
            self.docs, self.args.length, self.args.end_id, self.args.tokenizer
        )
        self._write(assemble_sequences(pieces, self.args.length, self.args.end_id))

    def _write(self, rows: DataFrame) -> None:
        write_table(rows, self.args.output)


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m legwork.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Commands], None]) -> Callable[..., argparse.Action]:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(
            "--documents",
            required=True,
            metavar="PATH",
            help="rows with a doc_id and a text",
        )
        options.add_argument(
            "--output", required=True, metavar="PATH", help="the table to write"
        )
        return options.add_argument

    add = command(Commands.keep_languages)
    add(
        "--labelled",
        metavar="PATH",
        help="documents with a lang to learn from; default: the input",
    )
    add(
        "--documents-per-language",
        type=int,
        default=Training.documents_per_language,
        help=DEFAULT_HELP,
    )
    add("--min-score", type=float, default=0.5, help=DEFAULT_HELP)

    command(Commands.exact_dedup)

    add = command(Commands.near_dedup)
    add(
        "--threshold",
        type=float,
        default=0.8,
        help=f"least similarity of five-word shingles; {DEFAULT_HELP}",
    )

    add = command(Commands.line_dedup)
    add(
        "--min-documents",
        type=int,
        default=TemplateRules.min_documents,
        help=DEFAULT_HELP,
    )

    add = command(Commands.fingerprint)
    add(
        "--max-edits",
        type=int,
        help="most edits whatever the length; by default only the share counts",
    )
    add(
        "--max-share",
        type=float,
        default=MAX_EDIT_RATIO,
        help=f"most edits per character; {DEFAULT_HELP}",
    )

    add = command(Commands.scan_secrets)
    add(
        "--reach",
        type=int,
        default=256,
        help=f"most code points between the parts of a credential; {DEFAULT_HELP}",
    )

    add = command(Commands.count_tokens)
    add("--budget", type=int, default=1024, help=DEFAULT_HELP)
    add("--tokenizer", metavar="FILE", help=TOKENIZER_HELP)

    add = command(Commands.mix)
    add(
        "--weight",
        type=source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    add(
        "--other-weight",
        type=float,
        default=1.0,
        help=f"of each source that is not named; {DEFAULT_HELP}",
    )
    add(
        "--share",
        type=float,
        default=Recipe.share,
        help=f"words of the mix per word of the corpus; {DEFAULT_HELP}",
    )
    add("--max-epochs", type=int, default=Recipe.max_epochs, help=DEFAULT_HELP)
    add("--shards", type=int, default=Recipe.shards, help=DEFAULT_HELP)
    add("--seed", type=int, default=0, help=DEFAULT_HELP)

    add = command(Commands.shard)
    add("--shards", type=int, required=True)
    add("--seed", type=int, default=0, help=DEFAULT_HELP)

    add = command(Commands.pack)
    add("--length", type=int, default=2048, help=DEFAULT_HELP)
    add(
        "--end-id",
        type=int,
        required=True,
        help="the token id that follows each document",
    )
    add("--tokenizer", metavar="FILE", help=TOKENIZER_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    args.run(Commands(build_session().read.parquet(args.documents), args))
