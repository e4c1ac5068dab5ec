"""Upload requests: content type, boundary, base64 bodies and multipart sections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# standard base64: groups of four alphabet characters, the last one possibly padded
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
DISPOSITION_PATTERN = r"(?im)^content-disposition:([^\r\n]*)"


def parameter(value: Column, name: str) -> Column:
    """A parameter of a header value, quotes removed; NULL if it has none of that name. Text inside
    other parameters' quotes is not searched."""
    skipped = rf';(?!\s*{name}=)|[^";]++|"[^"]*+"|"(?![^"]*+")'
    pattern = rf'(?i)^(?:{skipped})*+;\s*{name}=(?:"([^"]*)"|([^";\s]*))'
    text = F.concat(F.lit(";"), value)
    return F.when(text.rlike(pattern), F.concat(F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)))


def content_type(headers: Column) -> Column:
    """The 'content-type' header if non-empty, else 'Content-Type'; NULL if both are empty."""
    def value(k: str) -> Column:
        return F.nullif(F.try_element_at(headers, F.lit(k)), F.lit(""))
    return F.coalesce(value("content-type"), value("Content-Type"))


def boundary(ctype: Column) -> Column:
    """The boundary parameter with surrounding quotes removed; NULL when absent or empty."""
    return F.nullif(parameter(ctype, "boundary"), F.lit(""))


def valid_base64(body: Column) -> Column:
    return body.rlike(BASE64_PATTERN)


def decode_body(body: Column, is_base64: Column) -> Column:
    """Request bytes: strict standard base64 when flagged (NULL when invalid), else UTF-8."""
    return (F.when(is_base64, F.when(valid_base64(body), F.try_to_binary(body, F.lit("base64"))))
            .otherwise(F.encode(body, "UTF-8")))


def sections(payload: Column, bnd: Column) -> Column:
    """The sections of a multipart payload as text (one char per byte), in payload order.

    The payload is cut at lines '--<boundary>'; text before the first delimiter is dropped and
    the line '--<boundary>--' closes the body. Each section keeps the rest of its delimiter line
    and ends before the CRLF that precedes the next delimiter.
    """
    text = F.concat(F.lit("\r\n"), F.decode(payload, "ISO-8859-1"))
    # a delimiter is a whole line: the boundary, '--' if it closes the body, blanks and the line end
    quoted = F.replace(bnd, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))  # the boundary may hold the mark that ends quoting
    delimiter = F.concat(F.lit("\r\n--\\Q"), quoted, F.lit("\\E(?=(?:--)?[ \t]*(?:\r\n|\\z))"))
    pieces = F.split(text, delimiter, -1)
    after = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    closes = F.array_position(F.transform(after, lambda p: p.startswith("--")), True)
    return F.when(closes > 0, F.slice(after, 1, closes - 1)).otherwise(after)


def section_headers(section: Column) -> Column:
    cut = F.instr(section, "\r\n\r\n")
    return F.when(cut > 0, F.substring(section, F.lit(1), cut - 1)).otherwise(section)


def section_content(section: Column) -> Column:
    """The section's bytes after its first empty line (empty when it has none)."""
    cut = F.instr(section, "\r\n\r\n")
    text = F.when(cut > 0, F.substring(section, cut + 4, F.length(section))).otherwise(F.lit(""))
    return F.encode(text, "ISO-8859-1")


def section_filename(headers: Column) -> Column:
    """The filename parameter of the Content-Disposition header, quotes removed; NULL if none."""
    disposition = F.regexp_extract(headers, DISPOSITION_PATTERN, 1)
    return F.encode(parameter(disposition, "filename"), "ISO-8859-1").cast("string")  # the header's bytes are UTF-8
