"""Sources: topic records, socket lines, spout tuples and seed counts."""

from wordtally.sources.files import file_stream, stream_path
from wordtally.sources.lines import (
    LINES_SCHEMA,
    lines_file_stream,
    read_lines_table,
    socket_source,
    text_file_stream,
    with_batch_start,
)
from wordtally.sources.seed import SEED_SCHEMA, read_seed, seed_state
from wordtally.sources.spout import (
    CYCLE_WORDS,
    SPOUT_SCHEMA,
    cycle_word,
    cyclic_source,
    read_spout_table,
    spout_file_stream,
)
from wordtally.sources.topic import (
    TOPIC_SCHEMA,
    WORD_TOPIC,
    kafka_source,
    read_topic_table,
    topic_file_stream,
)

__all__ = [
    "CYCLE_WORDS", "LINES_SCHEMA", "SEED_SCHEMA", "SPOUT_SCHEMA", "TOPIC_SCHEMA", "WORD_TOPIC",
    "cycle_word", "cyclic_source", "file_stream", "kafka_source", "lines_file_stream",
    "read_lines_table", "read_seed", "read_spout_table", "read_topic_table", "seed_state",
    "socket_source", "spout_file_stream", "stream_path", "text_file_stream",
    "topic_file_stream", "with_batch_start",
]
