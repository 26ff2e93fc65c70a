"""Names parsed from file paths, read headers and annotation attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lane and mate suffix of an Illumina FASTQ file stem: _L + three digits,
# optionally followed by _R1 or _R2 and anything after it.
LANE_SUFFIX = r"_L([0-9]{3})(_R[12].*)?$"
# Sample-number suffix dropped from the display name: _S + digits.
SAMPLE_NUMBER_SUFFIX = r"_S[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(path: Column | str) -> Column:
    """File name after the last '/', minus its last extension."""
    name = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def fastq_sample(path: Column | str) -> Column:
    """Sample name: file stem without the lane (and mate) suffix."""
    return F.regexp_replace(file_stem(path), LANE_SUFFIX, "")


def fastq_display_name(path: Column | str) -> Column:
    """Sample name without its trailing sample number."""
    return F.regexp_replace(fastq_sample(path), SAMPLE_NUMBER_SUFFIX, "")


def fastq_lane(path: Column | str) -> Column:
    """Lane number from the file stem, null when the name carries none."""
    v = F.regexp_extract(file_stem(path), LANE_SUFFIX, 1)
    return F.when(v == "", F.lit(None).cast("int")).otherwise(v.cast("int"))


def read_name(header: Column | str) -> Column:
    """FASTQ header without the leading '@' and from the first space on."""
    return F.substring_index(F.regexp_replace(_col(header), "^@", ""), " ", 1)


def gtf_attribute(attributes: Column | str, key: str) -> Column:
    """Value of ``key "value";`` in a GTF attribute string, null when absent."""
    pattern = rf'(?:^|;)\s*{key} "([^"]*)"'
    a = _col(attributes)
    return F.when(a.rlike(pattern), F.regexp_extract(a, pattern, 1))


def cell_id(sample: Column | str, barcode: Column | str) -> Column:
    """Sample-qualified cell key, unique even when barcodes repeat across samples."""
    return F.concat_ws(":", _col(sample), _col(barcode))


def md5_fraction(seed: str, key: Column | str) -> Column:
    """Repeatable uniform number in [0, 1) from the md5 of ``seed:key``.

    It depends on the key alone, never on partitioning or task order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(2 ** 32)
