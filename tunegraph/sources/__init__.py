"""Table readers, file sources and topic transports."""
from tunegraph.sources.tables import read_table, stream_table, table_path
from tunegraph.sources.topics import to_topic_records, topic_stream, write_topic

__all__ = [
    "read_table", "stream_table", "table_path",
    
    "topic_stream", "to_topic_records", "write_topic",
]
