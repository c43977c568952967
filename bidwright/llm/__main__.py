"""Command-line entry point for the corpus queries."""

from bidwright.llm import queries
from bidwright.llm.cli import run_from_command_line

QUERIES = (
    queries.repeated_passages,
    queries.quality_scores,
    queries.source_mix,
    queries.warc_round_trip,
    queries.balanced_shards,
    queries.bpe_round_trip,
    queries.nearest_embeddings,
    queries.language_model_scores,
    queries.quality_rule_verdicts,
    queries.near_duplicate_groups,
)

if __name__ == "__main__":
    run_from_command_line({query.__name__: query for query in QUERIES})
