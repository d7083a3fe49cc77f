"""File-name expressions: parts, page names, output names, language tags, MIME types.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Stem and extension around the last dot; DOTALL so names with line breaks split too.
NAME_PARTS_PATTERN = r"(?s)^(.*)\.([^.]*)$"

# A 2 or 3 character tag between separators right before a five-digit page
# number and a 3 or 4 character extension; group 1 is the tag.
LANGUAGE_TAG_PATTERN = r".*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}"

# MIME type and preferred extension per lower-case file extension.
MIME_BY_EXTENSION = {
    "pdf": ("application/pdf", ".pdf"),
    "tif": ("image/tiff", ".tiff"),
    "tiff": ("image/tiff", ".tiff"),
    "png": ("image/png", ".png"),
    "txt": ("text/plain", ".txt"),
    "docx": ("application/vnd.openxmlformats-officedocument.wordprocessingml.document", ".docx"),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Trim U+0000 to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def filename_parts(name: Column | str) -> Column:
    """``struct<stem, ext>`` split at the last dot, both parts trimmed.

    NULL when the name is NULL, empty or has no dot; either part may be empty.
    """
    name = _col(name)
    stem = trim_control(F.regexp_extract(name, NAME_PARTS_PATTERN, 1))
    ext = trim_control(F.regexp_extract(name, NAME_PARTS_PATTERN, 2))
    return F.when(name.contains("."), F.struct(stem.alias("stem"), ext.alias("ext")))


def page_filename(name: Column | str, page_no: Column | str,
                  default_ext: str = "pdf", ext: str | None = None) -> Column:
    """``<stem>_<page_no, at least 5 digits>.<ext>``.

    Without a dot the trimmed whole name is the stem and ``default_ext`` the
    extension. ``ext`` forces an extension (text pages are always ``.txt``).
    """
    name = _col(name)
    parts = filename_parts(name)
    stem = F.coalesce(parts["stem"], trim_control(name))
    extension = F.lit(ext) if ext is not None else F.coalesce(parts["ext"], F.lit(default_ext))
    return F.format_string("%s_%05d.%s", stem, _col(page_no), extension)


def output_filename(name: Column | str, ext: str = "txt") -> Column:
    """Replace the extension: ``<stem>.<ext>``; the trimmed whole name is the stem without a dot."""
    name = _col(name)
    stem = F.coalesce(filename_parts(name)["stem"], trim_control(name), F.lit(""))
    return F.concat(stem, F.lit("." + ext))


def lang_from_filename(name: Column | str, pattern: str = LANGUAGE_TAG_PATTERN) -> Column:
    """Group 1 of the first unanchored match of ``pattern``, else NULL. Case is kept."""
    return F.nullif(F.regexp_extract(_col(name), pattern, 1), F.lit(""))


def _mime_map() -> Column:
    entries = []
    for extension, (mime_type, preferred) in MIME_BY_EXTENSION.items():
        entries += [F.lit(extension), F.struct(F.lit(mime_type).alias("mime_type"),
                                                F.lit(preferred).alias("mime_extension"))]
    return F.create_map(*entries)


def mime_from_extension(ext: Column | str) -> Column:
    """``struct<mime_type, mime_extension>`` for an extension, ignoring case; NULL if unknown."""
    return F.try_element_at(_mime_map(), F.lower(_col(ext)))
