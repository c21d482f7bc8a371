"""Recognition jobs over admitted uploads, ``(spark, base_dir)``.

No recognition engine ships with the library; these jobs run the built-in
signature check, so they report which files are readable.  Pass a real
recogniser to :func:`ordermill.operators.recognize.recognize_pages` or
``recognize_text`` for text.
"""

from __future__ import annotations

from ordermill.operators import recognize as RZ
from ordermill.operators import wordboxes as WB
from ordermill.sources import tables


def recognize_pages(spark, base_dir, recogniser=None):
    """Pages of every admitted PDF upload from the given (or built-in) recogniser."""
    uploads = RZ.admitted_uploads(tables.po_files(spark, base_dir), "pdf")
    return RZ.recognize_pages(uploads, recogniser or RZ.signature_check("pdf"))


def recognize_text(spark, base_dir, recogniser=None):
    """Text units of every admitted image upload from the given (or built-in) recogniser."""
    uploads = RZ.admitted_uploads(tables.po_files(spark, base_dir), "img")
    return RZ.recognize_text(uploads, recogniser or RZ.signature_check("img"))


def flatten_word_boxes(spark, base_dir):
    """Words of a vision service's nested boxes with their centre points."""
    return WB.flatten_word_boxes(tables.word_boxes(spark, base_dir))


def lines_from_word_boxes(spark, base_dir):
    """Text lines of photographed orders, rebuilt from a vision service's word boxes."""
    return WB.text_lines(tables.word_boxes(spark, base_dir))
