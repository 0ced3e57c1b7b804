"""CLI for the corpus operators. Tables are Parquet, and output directories must not yet exist."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lienhouse.errors import LienhouseError
from lienhouse.llm import queries
from lienhouse.llm.bpe import BpeCodec
from lienhouse.llm.curve_search import approximate_top_k
from lienhouse.llm.kd_search import exact_top_k, quantize
from lienhouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from lienhouse.llm.quality import QualityModel, train_quality_model
from lienhouse.llm.repeats import remove_repeated_passages
from lienhouse.llm.simhash import drop_near_duplicates
from lienhouse.llm.token_files import read_token_files, write_token_files
from lienhouse.llm.url_filter import extract_alias_links, judge_urls
from lienhouse.llm.warc import read_warc, resolve_revisits, write_warc
from lienhouse.session import build_session

_parser = ArgumentParser(prog="python -m lienhouse.llm", description=__doc__)
_parser.add_argument(
    "--master", help="the Spark master; leave it out under spark-submit"
)
_commands = _parser.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a `LienhouseError`."""
    options = _parser.parse_args(argv)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except LienhouseError as error:
        print(f"lienhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _command(name: str, *paths: str, **option_specs: dict) -> Callable:
    """Register a subcommand with positional `paths` and an option for each of `option_specs`."""

    def register(handler: Callable[[SparkSession, Namespace], None]) -> Callable:
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for path in paths:
            parser.add_argument(path)
        for option, settings in option_specs.items():
            parser.add_argument(f"--{option.replace('_', '-')}", **settings)
        parser.set_defaults(run=handler)
        return handler

    return register


def _number(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text}; {default} by default",
    }


_END_ID_OPTION = {
    "type": int,
    "required": True,
    "help": "the token id that ends each document",
}
_TOP_K_OPTION = _number(10, "the neighbours of each query")


@_command("train-quality", "documents", "labels", "model")
def _train_quality(spark: SparkSession, options: Namespace) -> None:
    """Train the quality classifier on labelled documents and save it."""
    input_dfs = map(spark.read.parquet, (options.documents, options.labels))
    train_quality_model(*input_dfs).save(spark, options.model)


@_command(
    "keep-good",
    "documents",
    "model",
    "output",
    min_score=_number(queries.MIN_QUALITY, "the least score that is kept"),
)
def _filter_by_quality(spark: SparkSession, options: Namespace) -> None:
    """Filter documents by their score from a saved quality classifier."""
    meets_threshold = (
        QualityModel.load(spark, options.model).score("text") >= options.min_score
    )
    spark.read.parquet(options.documents).filter(meets_threshold).write.parquet(
        options.output
    )


@_command(
    "judge-urls",
    "pages",
    "rules",
    "output",
    redirects={
        "help": "a table of the (url, target) redirects that a crawler has followed"
    },
)
def _classify_urls(spark: SparkSession, options: Namespace) -> None:
    """Allow or block each page by applying (action, host, path) rules to its URL and aliases."""
    pages = spark.read.parquet(options.pages)
    links = extract_alias_links(pages)
    if options.redirects:
        links = links.union(spark.read.parquet(options.redirects).select(links.columns))
    judge_urls(pages, spark.read.parquet(options.rules), links).write.parquet(
        options.output
    )


@_command(
    "drop-near-duplicates",
    "documents",
    "output",
    shingle_words=_number(queries.SHINGLE_WORDS, "the words of a shingle"),
    max_distance=_number(
        queries.MAX_BIT_DISTANCE, "the bits in which near duplicates may differ"
    ),
)
def _drop_near_duplicates(spark: SparkSession, options: Namespace) -> None:
    """Drop near-duplicate documents, keeping the first of each cluster."""
    drop_near_duplicates(
        spark.read.parquet(options.documents),
        shingle_words=options.shingle_words,
        max_distance=options.max_distance,
    ).write.parquet(options.output)


@_command(
    "cut-repeats",
    "documents",
    "output",
    window=_number(queries.REPEAT_WINDOW, "the fewest words that count as a repeat"),
)
def _deduplicate_substrings(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    documents = spark.read.parquet(options.documents)
    remove_repeated_passages(documents, options.window).write.parquet(options.output)


@_command("encode", "documents", "tokenizer", "output")
def _encode(spark: SparkSession, options: Namespace) -> None:
    """Encode each document to byte-level BPE token ids."""
    ids = BpeCodec(spark, options.tokenizer).encode("text").alias("ids")
    spark.read.parquet(options.documents).select("doc_id", ids).write.parquet(
        options.output
    )


@_command("decode", "encoded", "tokenizer", "output")
def _decode(spark: SparkSession, options: Namespace) -> None:
    """Decode each document's byte-level BPE token ids to text."""
    text = BpeCodec(spark, options.tokenizer).decode("ids").alias("text")
    spark.read.parquet(options.encoded).select("doc_id", text).write.parquet(
        options.output
    )


@_command(
    "pack",
    "documents",
    "tokenizer",
    "output",
    capacity=_number(queries.SEQUENCE_TOKENS, "the most tokens of a sequence"),
    end_id=_END_ID_OPTION,
)
def _pack(spark: SparkSession, options: Namespace) -> None:
    """Tokenize documents and pack them into training sequences, one per row."""
    documents = spark.read.parquet(options.documents)
    chunks = tokenize_and_chunk(
        documents, options.tokenizer, options.capacity, options.end_id
    )
    assemble_sequences(pack_chunks(chunks, options.capacity)).write.parquet(
        options.output
    )


@_command(
    "write-tokens",
    "documents",
    "tokenizer",
    "folder",
    end_id=_END_ID_OPTION | {"required": False},
)
def _write_tokens(spark: SparkSession, options: Namespace) -> None:
    """Tokenize documents and write the token ids to seekable Zstandard files."""
    documents = spark.read.parquet(options.documents)
    write_token_files(
        documents, options.folder, options.tokenizer, end_id=options.end_id
    )


@_command(
    "read-tokens", "folder", "output", wanted={"help": "a table of the doc_ids to read"}
)
def _read_tokens(spark: SparkSession, options: Namespace) -> None:
    """Read each document's token ids from token files into a table."""
    doc_ids = spark.read.parquet(options.wanted) if options.wanted else None
    read_token_files(spark, options.folder, doc_ids).write.parquet(options.output)


@_command("write-warc", "pages", "folder")
def _write_warc(spark: SparkSession, options: Namespace) -> None:
    """Write pages to WARC files."""
    write_warc(spark.read.parquet(options.pages), options.folder)


@_command("read-warc", "folder", "output")
def _read_warc(spark: SparkSession, options: Namespace) -> None:
    """Read pages from WARC files, resolving revisit records to their full HTML."""
    records = read_warc(spark, options.folder).filter("page_id IS NOT NULL")
    pages = resolve_revisits(records, ["payload"])
    pages.selectExpr("page_id", "url", "string(payload) AS html").write.parquet(
        options.output
    )


@_command(
    "neighbours",
    "vectors",
    "queries",
    "output",
    k=_TOP_K_OPTION,
    recall=_number(0.96, "the share of the true neighbours to find"),
)
def _find_approximate_neighbours(spark: SparkSession, options: Namespace) -> None:
    """Find each query's approximate top-k neighbours by inner product, using Hilbert curves."""
    input_dfs = map(spark.read.parquet, (options.vectors, options.queries))
    approximate_top_k(*input_dfs, options.k, recall=options.recall).write.parquet(
        options.output
    )


@_command(
    "exact-neighbours",
    "vectors",
    "queries",
    "output",
    k=_TOP_K_OPTION,
    scale=_number(256, "the steps into which a unit of a component is cut"),
)
def _find_exact_neighbours(spark: SparkSession, options: Namespace) -> None:
    """Find each query's exact top-k neighbours by inner product over quantized vectors."""
    paths = options.vectors, options.queries
    quantized_dfs = (
        quantize(spark.read.parquet(path), options.scale) for path in paths
    )
    exact_top_k(*quantized_dfs, options.k).write.parquet(options.output)
