"""The register-category parameter of a report."""

from __future__ import annotations


def split_categories(text: str | None) -> list[str] | None:
    """Split the comma-separated category text the way the report has always read it.

    ``None`` and the empty text mean "no category filter" and give ``None``.  Otherwise the
    text is split on commas without trimming, and trailing empty items are dropped, so
    ``"FMCG,"`` means ``["FMCG"]``, ``","`` gives ``[]`` (matches nothing) and ``"A, B"``
    gives ``["A", " B"]``.  Leading and inner empty items are kept.
    """
    if text is None or text == "":
        return None
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
