"""Parsing raw document text into typed trees (the silver step).

One ``from_xml`` call per document version fills the typed schema of
:mod:`clinlake.operators.schema`.  The same call flags text that is not
well-formed XML through its corrupt-record field, so malformed input never
fails a job and is never parsed twice.  The root element's name and namespace,
which the XML reader does not expose, come from a regular expression on the
start of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.schema import CORRUPT_FIELD, XML_OPTIONS, cda_schema
from clinlake.operators.tree import elements
from clinlake.session import apply_required_conf

CDA_ROOT = "ClinicalDocument"
CDA_NAMESPACE = "urn:hl7-org:v3"

VERSION_KEY = ["file_path", "file_modification_time", "value"]
FILE_COLUMNS = ["file_path", "file_name", "file_size", "file_block_start",
                "file_block_length", "file_modification_time"]
SILVER_COLS = [*FILE_COLUMNS, "malformed", CORRUPT_FIELD, "bz_load_datetime", "load_datetime"]

# Byte-order mark, white space, XML declaration, comments and DOCTYPE that may
# precede the root element, then the root start tag: prefix, local name, attributes.
_PROLOG = r"^(?:\s|\x{FEFF}|<\?[\s\S]*?\?>|<!--[\s\S]*?-->|<!DOCTYPE[^>]*>)*"
_ROOT_TAG = _PROLOG + r"<(?:([A-Za-z_][\w.\-]*):)?([A-Za-z_][\w.\-]*)((?:\s[^>]*)?)/?>"


def distinct_versions(listing: DataFrame) -> DataFrame:
    """One row per distinct file version ``(file_path, file_modification_time, value)``.

    Listings repeat rows (replayed listings); two versions sharing path and
    time but differing in text both stay.
    """
    return listing.dropDuplicates(VERSION_KEY)


def root_element(value: Column) -> Column:
    """Local name of the root element as written (prefix dropped), NULL if none."""
    return F.nullif(F.regexp_extract(value, _ROOT_TAG, 2), F.lit(""))


def root_namespace(value: Column) -> Column:
    """Namespace URI bound to the root element's prefix (or the default one)."""
    prefix = F.regexp_extract(value, _ROOT_TAG, 1)
    attrs = F.regexp_extract(value, _ROOT_TAG, 3)
    default_ns = F.regexp_extract(attrs, r"""(?:^|\s)xmlns\s*=\s*["']([^"']*)["']""", 1)
    names = F.regexp_extract_all(attrs, F.lit(r"""xmlns:([\w.\-]+)\s*=\s*["'][^"']*["']"""), F.lit(1))
    uris = F.regexp_extract_all(attrs, F.lit(r"""xmlns:[\w.\-]+\s*=\s*["']([^"']*)["']"""), F.lit(1))
    bound = F.try_element_at(F.map_from_arrays(names, uris), prefix)
    ns = F.when(prefix == "", default_ns).otherwise(bound)
    return F.nullif(ns, F.lit(""))


def parse_documents(versions: DataFrame, keep_value: bool = False, whole: bool = False) -> DataFrame:
    """Parse each version's ``value`` once into the fields that the fact tables need.

    Adds ``content_hash`` (SHA-256 of the text, identifying versions that
    share path and time), ``doc`` (typed tree, NULL for malformed text), ``malformed``,
    ``_corrupt_record`` (raw text of malformed rows only), ``root_element`` and
    ``is_clinical`` (well-formed with root ``ClinicalDocument`` in the HL7 v3
    namespace).  ``value`` is dropped unless ``keep_value``.  With ``whole``, ``elements`` holds
    the whole tree of well-formed documents (:mod:`clinlake.operators.tree`).
    """
    apply_required_conf(versions.sparkSession)
    parsed = F.from_xml(F.col("value"), cda_schema(), XML_OPTIONS)
    out = (versions
           .withColumn("content_hash", F.sha2(F.col("value"), 256))
           .withColumn("_parsed", parsed)
           .withColumn("malformed", F.col("_parsed")[CORRUPT_FIELD].isNotNull())
           .withColumn(CORRUPT_FIELD, F.col("_parsed")[CORRUPT_FIELD])
           .withColumn("root_element", F.when(~F.col("malformed"), root_element(F.col("value"))))
           .withColumn("root_namespace", F.when(~F.col("malformed"), root_namespace(F.col("value"))))
           .withColumn("is_clinical", ~F.col("malformed")
                       & (F.col("root_element") == CDA_ROOT)
                       & F.coalesce(F.col("root_namespace") == CDA_NAMESPACE, F.lit(False)))
           .withColumn("doc", F.when(~F.col("malformed"), F.col("_parsed").dropFields(CORRUPT_FIELD)))
           .drop("_parsed"))
    if whole:
        out = out.withColumn("elements", elements(F.when(~F.col("malformed"), F.col("value"))))
    if not keep_value:
        out = out.drop("value")
    return out


def to_silver(bronze: DataFrame, whole: bool = True) -> DataFrame:
    """Parse bronze rows: flag malformed text, keep raw text only for it, stamp the load time.

    Well-formed documents keep their whole tree in ``elements``, and the fields of the fact
    tables in ``doc``; both are NULL or empty for malformed ones.  Without ``whole``, there is
    no column ``elements``.
    """
    parsed = parse_documents(bronze.withColumnRenamed("load_datetime", "bz_load_datetime"), whole=whole)
    return parsed.withColumn("load_datetime", F.current_timestamp()).select(
        *SILVER_COLS, "content_hash", "root_element", "root_namespace", "is_clinical", "doc", *["elements"] * whole)


def is_malformed(value: Column) -> Column:
    """True when the text is not well-formed XML (no complete root element)."""
    probe = F.from_xml(value, f"{CORRUPT_FIELD} STRING",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})
    return probe[CORRUPT_FIELD].isNotNull()


def with_variant_tree(df: DataFrame, column: str = "parsed_xml") -> DataFrame:
    """Add a schema-less ``VARIANT`` tree of each well-formed document (NULL otherwise).

    For ad-hoc questions through :func:`variant_paths`.  Guarded by the
    malformed test, because parsing malformed text to a variant fails even in
    permissive mode.  Number-like text is stored as numbers in a variant
    (``02134`` becomes ``2134``), so the fact tables read the typed tree.
    """
    tree = F.from_xml(F.col("value"), "variant", {"mode": "PERMISSIVE"})
    return df.withColumn(column, F.when(~is_malformed(F.col("value")), tree))


def variant_paths(df: DataFrame, paths: dict[str, str], column: str = "parsed_xml") -> DataFrame:
    """Read ``{name: "a.b._attr"}`` paths from a variant tree as strings (NULL when absent)."""
    return df.withColumns({name: F.try_variant_get(F.col(column), f"$.{path}", "string")
                           for name, path in paths.items()})


def split_malformed(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed documents, quarantined documents) of a silver table."""
    return silver.filter(~F.col("malformed")), silver.filter(F.col("malformed"))
