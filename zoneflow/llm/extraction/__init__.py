"""Extract the main text of web pages by labelling their blocks with a conditional random field."""

from zoneflow.llm.extraction.main_text import (
    fit_extractor,
    self_labelled,
    with_main_text,
)

__all__ = ["fit_extractor", "self_labelled", "with_main_text"]
