"""Column expressions built from Spark built-ins."""
from tunegraph.functions.requests import graph_query_text, graph_request_url
from tunegraph.functions.text import (
    join_non_blank,
    manifest_tokens,
    message_id,
    playlist_id_of,
    quote_and_join,
    split_id_line,
    strip_enclosing_quotes,
    strip_space,
)

__all__ = [
    
    
    
    
    "graph_query_text", "graph_request_url",
    "join_non_blank", "manifest_tokens", "message_id", "playlist_id_of",
    "quote_and_join", "split_id_line", "strip_enclosing_quotes", "strip_space",
]
