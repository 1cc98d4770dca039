"""Writers: term-clustered Parquet tables and the text interchange formats."""

from lexis.sinks.tables import write_clustered
from lexis.sinks.textio import write_lines, write_ranking_text, write_scores_text

__all__ = ["write_clustered", "write_lines", "write_ranking_text", "write_scores_text"]
