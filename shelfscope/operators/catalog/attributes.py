"""Attribute extraction from listing titles: memory, pack size, brand and colour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    min_by,
    regexp_replace,
    transform,
    when,
)

from shelfscope.functions.binding import make_struct
from shelfscope.functions.matching import map_lookup
from shelfscope.functions.numbers import NUMERAL, NUMERAL_START, number
from shelfscope.functions.text import (
    WORD_END,
    WORD_START,
    any_of,
    extract,
    extract_all,
    replace_placeholder,
    trim_whitespace,
)
from shelfscope.operators.cleaning.taxonomy import Taxonomy
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.phrases import label_by_phrase

RAM_GB = (2, 256)
STORAGE_GB = (32, 65536)
GB_PER_TB = 1024
STORAGE_TYPES = {"nvme": "NVMe SSD", "ssd": "SSD", "hdd": "HDD"}

# Maps net content unit aliases to their canonical units.
CONTENT_UNITS = {
    "ml": "ml",
    "l": "l",
    "g": "g",
    "gm": "g",
    "kg": "kg",
    "oz": "oz",
    "pcs": "pcs",
    "piece": "pcs",
    "pieces": "pcs",
}

_MEDIUM = "(?:nvme|ssd|hdd|storage|rom)"
_RAM = (
    rf"(?i){NUMERAL_START}(?:([0-9])\s*x\s*)?([0-9]+)\s*gb\s*(?:ram|ddr|lpddr|memory)"
)
_DRIVE = rf"{NUMERAL_START}{NUMERAL}\s*(?:tb(?:\s*{_MEDIUM})?|gb\s*{_MEDIUM})"
_RAM_AND_STORAGE = rf"{WORD_START}[0-9]++/[0-9]++{WORD_END}"
_SIZE = rf"({NUMERAL})\s*({any_of(CONTENT_UNITS)}){WORD_END}"


def _parse_ram_storage_pair(mention: Column) -> tuple[Column, Column]:
    """Parse RAM and storage from a pair such as ``8/256``. Both are null unless both are in their valid ranges."""
    ram = number(mention)
    storage = number(mention, "/(.+)", 1)
    in_range = ram.between(*RAM_GB) & storage.between(*STORAGE_GB)
    return when(in_range, ram), when(in_range, storage)


def _ram_size(mention: Column) -> Column:
    module_count = number(mention, _RAM, 1)
    size = number(mention, _RAM, 2)
    return when(size.between(*RAM_GB), size * coalesce(module_count, lit(1)))


def _storage_candidate(mention: Column, position: Column) -> Column:
    parsed_gb = number(mention) * when(mention.contains("tb"), GB_PER_TB).otherwise(1)
    size = when(mention.contains("/"), _parse_ram_storage_pair(mention)[1]).otherwise(
        parsed_gb
    )
    storage_type = coalesce(
        map_lookup(extract(mention, _MEDIUM), STORAGE_TYPES), lit("unknown")
    )
    return make_struct(gb=size, leftmost=-position, type=storage_type)


def extract_memory_storage(listings: DataFrame, text: str = "title") -> DataFrame:
    """Add ``ram_gb``, ``storage_gb`` and ``storage_type`` from the largest valid sizes in the ``text`` column.

    A size needs a RAM or storage keyword, or must be part of a pair such as ``8/256``, which excludes graphics memory.
    """
    mentions = transform(
        extract_all(text, f"(?i)(?=[0-9])(?=({_DRIVE}|{_RAM_AND_STORAGE}))", 1), lower
    )
    ram_sizes = concat(
        transform(extract_all(text, _RAM), _ram_size),
        transform("_mentions", lambda mention: _parse_ram_storage_pair(mention)[0]),
    )
    drives = F.filter(
        transform("_mentions", _storage_candidate),
        lambda drive: drive["gb"].between(*STORAGE_GB),
    )
    return (
        listings.withColumn("_mentions", mentions)
        .withColumns(
            {"ram_gb": array_max(ram_sizes).cast("int"), "_drive": array_max(drives)}
        )
        .withColumns(
            {"storage_gb": col("_drive.gb"), "storage_type": col("_drive.type")}
        )
        .drop("_mentions", "_drive")
    )


def extract_pack_size(listings: DataFrame) -> DataFrame:
    """Add pack count, unit size, unit and total size parsed from the title.

    A multipack such as ``6 x 330 ml`` takes precedence over a plain size. Totals of 1000 g or more are displayed in kg.
    """
    pack_text = coalesce(
        extract("_title", rf"(?i){NUMERAL}\s*x\s*{_SIZE}"),
        extract("_title", f"(?i){_SIZE}"),
    )
    pack_count = coalesce(
        number("_pack", rf"\A({NUMERAL})\s*x", 1), when(isnotnull("_pack"), 1.0)
    )
    unit = col("unit")
    total = col("pack_count") * col("unit_size")
    display_in_kg = (unit == "g") & (total >= 1000)
    return (
        listings.withColumn(
            "_title", regexp_replace("title", ",(?<=[0-9],)(?=[0-9])", ".")
        )
        .withColumn("_pack", lower(pack_text))
        .withColumns(
            {
                "pack_count": pack_count,
                "unit_size": number("_pack", _SIZE, 1),
                "unit": map_lookup(extract("_pack", _SIZE, 2), CONTENT_UNITS),
            }
        )
        .withColumns(
            {
                "total_size": total,
                "display_size": when(display_in_kg, total / 1000).otherwise(total),
                "display_unit": when(display_in_kg, "kg").otherwise(unit),
            }
        )
        .drop("_title", "_pack")
    )


def match_known_brands(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``brand`` in its canonical spelling, and its ``brand_source``.

    Use ``product_brand`` if present, even if the taxonomy lacks it; otherwise use the longest known brand in the title.
    """
    brands = taxonomy.phrases("brand_name", any_case=True)
    listed_brand = trim_whitespace(replace_placeholder("product_brand"))
    brand_lookup = (
        brands.groupBy("pattern")
        .agg(min_by("label", "rule_id"))
        .toDF("_spelling", "_spelled")
    )
    title = when(listed_brand.isNull(), lower("title"))
    with_title_brand = label_by_phrase(
        listings, ["listing_id"], [title], brands, "_in_title", whole=True
    )
    with_join_key = with_title_brand.withColumn("_spelling", lower(listed_brand))
    joined = lookup_join(
        with_join_key, brand_lookup, ["_spelling"], salt_by=["listing_id"]
    )
    source = (
        when(listed_brand.isNotNull(), "stated")
        .when(isnotnull("_in_title"), "title")
        .otherwise("none")
    )
    columns = {
        "brand": coalesce("_spelled", listed_brand, "_in_title"),
        "brand_source": source,
    }
    return joined.withColumns(columns).drop("_spelling", "_spelled", "_in_title")


def extract_color(listings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add ``color``: the first colour in taxonomy order that appears in the title, in English or Arabic."""
    colors = taxonomy.phrases("color", any_case=True)
    return label_by_phrase(
        listings,
        ["listing_id"],
        [lower("title")],
        colors,
        "color",
        whole=True,
        longest=False,
    )


def gigabytes(size_col: str) -> Column:
    """Format a size as it appears in listings, such as ``8GB``."""
    return concat(F.round(size_col).cast("int"), lit("GB"))
