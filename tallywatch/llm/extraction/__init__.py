"""Main content extraction and boilerplate removal using a graphical model over the DOM tree."""

from tallywatch.llm.extraction.pages import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from tallywatch.llm.extraction.starter import starter_pages
from tallywatch.llm.extraction.tree_model import ContentModel

__all__ = [
    "ContentModel",
    "extract_main_text",
    "label_by_markup",
    "starter_pages",
    "train_content_model",
]
