"""Read and write WARC 1.1 web archives, including revisit records and segmented records."""

from tallymill.llm.warc.reading import read_archives, resolve_revisits
from tallymill.llm.warc.writing import Layout, write_archives

__all__ = ["Layout", "read_archives", "resolve_revisits", "write_archives"]
