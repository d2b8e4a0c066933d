"""Column expressions for embedding site icons as data URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    length,
    lit,
    replace,
    substring,
    when,
)

from feedlens.functions.markup import concat_parts
from feedlens.functions.text import to_display_text

# Hex-encoded magic bytes of each image format, mapped to its MIME type.
IMAGE_SIGNATURES = {
    "89504E47": "image/png",
    "00000100": "image/x-icon",
    "FFD8FF": "image/jpeg",
    "47494638": "image/gif",
    "3C737667": "image/svg+xml",
}


def data_uri(content: Column | str, mime_type: Column | str) -> Column:
    """Encode binary content as a single-line data URI; null if the content is null or empty."""
    # Spark wraps base64 output at 76 characters, but line breaks aren't valid in a URI.
    encoded = replace(base64(content), lit("\r\n"), lit(""))
    return when(
        length(content) > 0,
        concat_parts("data:", to_display_text(mime_type), ";base64,", encoded),
    )


def detect_image_type(content: Column | str) -> Column:
    """Detect an image's MIME type from its magic bytes; null if they aren't recognized."""
    header_hex = F.hex(substring(content, 1, max(map(len, IMAGE_SIGNATURES)) // 2))
    return coalesce(
        *(
            when(header_hex.startswith(magic), mime_type)
            for magic, mime_type in IMAGE_SIGNATURES.items()
        )
    )
