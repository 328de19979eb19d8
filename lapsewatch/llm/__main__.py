"""CLI for ``python -m lapsewatch.llm``. Each corpus operator command writes a new directory."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from lapsewatch.command_line import build_parser, run_command
from lapsewatch.llm import queries, resharding, warc
from lapsewatch.llm.chat_format import TAGGED_TURNS, ChatTemplate, format_conversations
from lapsewatch.llm.decontamination import find_benchmark_passages
from lapsewatch.llm.jaccard_join import near_duplicate_groups
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from lapsewatch.llm.neighbours import build_index, nearest_neighbours
from lapsewatch.llm.packing import SEQUENCE_LENGTH, assemble_sequences, pack_along_curve
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.suffix_dedup import remove_repeated_bytes
from lapsewatch.llm.tasks import write_table
from lapsewatch.sources.inputs import load_table

_OPTIONS = {
    "window_words": {"type": int, "help": "length of the shortest repeat, in words"},
    "min_bytes": {"type": int, "help": "length of the shortest repeat, in bytes"},
    "percent": {
        "type": int,
        "help": "least Jaccard similarity of near copies, in percent",
    },
    "shards": {"type": int, "help": "number of shards of equal size"},
    "tokenizer": {
        "help": "a file of the tokenizers library; by default one in TOKENIZER_DIR"
    },
    "end_id": {"type": int, "help": "the token id that ends a document"},
    "length": {"type": int, "help": "tokens per sequence"},
    "where": {
        "help": "a SQL condition on the index, such as url LIKE 'https://example.org/%%'"
    },
    "template": {"help": "a file with the chat template"},
    "control": {
        "nargs": "*",
        "help": "the template's control strings, which messages must escape",
    },
    "count": {"type": int, "help": "neighbours per query"},
}


def cut_passages(spark, documents, destination, *, window_words=13):
    """Remove passages that also occur in a document with a smaller id."""
    write_table(
        remove_repeated_passages(load_table(spark, documents), window_words),
        destination,
    )


def cut_repeats(spark, documents, destination, *, min_bytes=400):
    """Remove all occurrences of long duplicated byte sequences."""
    write_table(
        remove_repeated_bytes(load_table(spark, documents), min_bytes), destination
    )


def group_copies(spark, documents, destination, *, percent=80):
    """Assign each document the smallest id in its near-duplicate group."""
    write_table(
        near_duplicate_groups(load_table(spark, documents), percent=percent),
        destination,
    )


def label_languages(spark, labelled, documents, destination):
    """Fit a language ID model on labelled documents and label the spans of other documents."""
    model = fit_language_model(load_table(spark, labelled))
    write_table(identify_languages(load_table(spark, documents), model), destination)


def find_leaks(spark, documents, benchmark, destination):
    """List the documents that contain a benchmark item."""
    inputs = load_table(spark, documents), load_table(spark, benchmark)
    write_table(find_benchmark_passages(*inputs), destination)


def pack(
    spark, documents, destination, *, end_id, tokenizer=None, length=SEQUENCE_LENGTH
):
    """Tokenize documents and pack similar ones together into sequences."""
    tokenizer_path = tokenizer or queries.tokenizer_file()
    segments_df = pack_along_curve(
        load_table(spark, documents), tokenizer_path, end_id, length
    )
    write_table(assemble_sequences(segments_df, length, pad_id=end_id), destination)


def reshard(spark, source, destination, *, shards):
    """Reshard a Parquet table, or the output of a previous run, into equal-sized shards."""
    source_shards = resharding.ShardSet.open(spark, source, shards)
    resharding.reshard(
        spark,
        source_shards,
        resharding.equal_capacities(source_shards, shards),
        destination,
    )


def archive(spark, pages, destination):
    """Write pages to indexed WARC archives with deduplicated payloads."""
    warc.write_archives(load_table(spark, pages), destination)


def extract(spark, archives, destination, *, where="true"):
    """Extract the pages matching a SQL predicate from indexed WARC archives."""
    filtered_index_df = warc.read_index(spark, archives).filter(where)
    write_table(warc.restore_pages(filtered_index_df, archives), destination)


def format_chats(spark, conversations, destination, *, template=None, control=()):
    """Render conversations as training text with loss spans."""
    template_source = template and Path(template).read_text(encoding="utf-8")
    chat_template = (
        ChatTemplate(template_source, tuple(control)) if template else TAGGED_TURNS
    )
    write_table(
        format_conversations(load_table(spark, conversations), chat_template),
        destination,
    )


def neighbours(spark, embeddings, wanted, destination, *, count=5):
    """Find the nearest embeddings to each query vector by cosine similarity."""
    index = build_index(load_table(spark, embeddings))
    write_table(
        nearest_neighbours(index, load_table(spark, wanted), count), destination
    )


_COMMANDS = (
    cut_passages,
    cut_repeats,
    group_copies,
    label_languages,
    find_leaks,
    pack,
    reshard,
    archive,
    extract,
    format_chats,
    neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    run_command(
        build_parser("lapsewatch.llm", "Corpus jobs on Spark.", _COMMANDS, _OPTIONS),
        argv,
    )


if __name__ == "__main__":
    main()
