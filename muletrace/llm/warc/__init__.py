"""Write web pages to deterministic WARC 1.1 archives and read them back."""

from muletrace.llm.warc.reader import read_warc
from muletrace.llm.warc.writer import ArchiveSettings, write_warc

__all__ = ["ArchiveSettings", "read_warc", "write_warc"]
