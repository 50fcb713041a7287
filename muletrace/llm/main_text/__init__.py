"""Extract the main content of web pages using line-block text density."""

from muletrace.llm.main_text.line_blocks import LineBlocks, extract_main_text

__all__ = ["LineBlocks", "extract_main_text"]
