"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenise.

Each operator's docstring lists its required input columns. Extra columns never affect the
result: reports omit them, and filters pass them through unchanged.
"""

from epiledger.session import register_module_by_value

register_module_by_value(__name__)
