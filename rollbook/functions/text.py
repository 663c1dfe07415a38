"""Column expressions for text normalization, label formatting and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
    zip_with,
)

from rollbook.functions.literals import string_map_literal

# Every character with the Unicode White_Space property; ``(?U)\s`` matches the same set.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented letters and their ASCII replacements, for values and for column names.
VALUE_ACCENTS = ("áéíóúàèìòùäëïöüñ", "aeiouaeiouaeioun")
NAME_ACCENTS = ("áàäâéèëêíìïîóòöôúùüûñ", "aaaaeeeeiiiioooouuuun")

# Accented letters that must not appear in normalized text.
FORBIDDEN_ACCENTS = "áéíóúàèìòùñ"

# Placeholder strings that spreadsheet exports use for missing values.
NULL_MARKERS = ("nan", "none")

_ASCII_WORDS_PATTERN = r"^[!-~]++(?: [!-~]++)*+\z"
_VISIBLE_LATIN_1 = [chr(code) for code in (*range(0x21, 0x7F), *range(0xA1, 0x100))]


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return true if the text contains a non-whitespace character, or null for null input.

    Most values start with a visible ASCII character, which a comparison detects much faster than a regex.
    """
    return text.between("!", "~") | text.rlike(r"(?U)\S")


def strip_to_null(text: Column) -> Column:
    """Strip the text, returning null if the result is empty."""
    return when(has_content(text), strip(text))


def is_blank(value: Column) -> Column:
    """Return true if the value is null or an empty string."""
    return value.isNull() | (value.cast("string") == "")


def fold_accents(text: Column) -> Column:
    """Remove diacritics from the letters in ``VALUE_ACCENTS``, both uppercase and lowercase."""
    accented, unaccented = VALUE_ACCENTS
    return translate(text, accented + accented.upper(), unaccented + unaccented.upper())


def clean_text(text: Column) -> Column:
    """Strip, lowercase, fold accents and collapse repeated whitespace; return null if the result is empty.

    Most cells are ASCII words separated by single spaces, so they take a fast path that only lowercases.
    """
    normalized = regexp_replace(fold_accents(lower(strip(text))), r"(?U)\s{2,}", " ")
    return when(text.rlike(_ASCII_WORDS_PATTERN), lower(text)).when(
        has_content(text), normalized
    )


def clean_text_array(cells: Column) -> Column:
    """Apply ``clean_text`` to every element of an array.

    A single regex match checks whether all cells are Latin-1 words separated by single spaces. If so, a fast
    path applies only a one-to-one character translation.
    """
    source_chars = "".join(
        char for char in _VISIBLE_LATIN_1 if char.isupper() or char in VALUE_ACCENTS[0]
    )
    target_chars = source_chars.lower().translate(str.maketrans(*VALUE_ACCENTS))

    def lower_and_fold(text: Column) -> Column:
        has_non_ascii = length(text) < octet_length(text)
        return when(
            has_non_ascii, translate(text, source_chars, target_chars)
        ).otherwise(lower(text))

    use_fast_path = _contains_only_words(cells, _VISIBLE_LATIN_1)
    return when(use_fast_path, transform(cells, lower_and_fold)).otherwise(
        transform(cells, clean_text)
    )


def nullify_missing_markers(cleaned: Column) -> Column:
    """Replace ``NULL_MARKERS`` values in already cleaned text with null."""
    return when(~cleaned.isin(*NULL_MARKERS), cleaned)


def title_if_upper(text: Column) -> Column:
    """Convert all-uppercase text to title case: ``D'ALTO-2A`` becomes ``D'Alto-2A``. Other text is unchanged."""
    word_pattern = lit(r"(\P{L}*\p{L}?)(\p{L}*)")
    words = zip_with(
        regexp_extract_all(text, word_pattern, 1),
        regexp_extract_all(text, word_pattern, 2),
        lambda head, tail: concat(head, lower(tail)),
    )
    return when(
        text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}"), array_join(words, "")
    ).otherwise(text)


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest; ``initcap`` would capitalize every word."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def canonicalize_label(
    label: Column, canonical_labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a label to its canonical form, falling back to the label itself and then to ``default``."""
    return coalesce(
        try_element_at(string_map_literal(canonical_labels), label), label, lit(default)
    )


def column_name(header: Column) -> Column:
    """Normalize a header cell to a column name: ``No. DE DOCENTES`` becomes ``no_de_docentes``."""
    folded = translate(lower(strip(header)), *NAME_ACCENTS)
    return regexp_replace(regexp_replace(folded, r"(?U)[\s.-]+", "_"), "[^a-z0-9_]", "")


def column_names(header: Column) -> Column:
    """Normalize an array of header cells to unique column names, with null for dropped columns.

    Empty and ``unnamed`` names are dropped. The second occurrence of a name gets the suffix ``_1`` and the
    third ``_2``. If names still collide, only the first is kept.
    """

    def nullify_unnamed(name: Column) -> Column:
        return when((name != "") & ~name.startswith("unnamed"), name)

    def suffix_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, position: Column) -> Column:
            prior_count = position - size(
                array_remove(F.slice(names, 1, position), name)
            )
            return when(prior_count == 0, name).otherwise(
                concat(name, lit("_"), prior_count)
            )

        return transform(names, add_suffix)

    def nullify_duplicates(names: Column) -> Column:
        return transform(
            names,
            lambda name, position: when(
                array_position(names, name) == position + 1, name
            ),
        )

    # Each step references the whole previous array. Wrap it in a single-element array so it is evaluated only once.
    wrapped = array(transform(transform(header, column_name), nullify_unnamed))
    return transform(transform(wrapped, suffix_duplicates), nullify_duplicates)[0]


def normalization_violations(text: Column) -> dict[str, Column]:
    """Return predicates that detect unnormalized text, keyed by violation name."""
    return {
        "accented": text.rlike(f"[{FORBIDDEN_ACCENTS}{FORBIDDEN_ACCENTS.upper()}]"),
        "double_spaced": text.contains("  "),
        "blank": trim(text) == "",
        "upper_case": lower(text) != text,
    }


def is_definitely_normalized(cells: Column) -> Column:
    """Return true only if no array element has any ``normalization_violations``; false is inconclusive."""
    allowed_chars = (
        char
        for char in _VISIBLE_LATIN_1
        if char == char.lower() and char not in FORBIDDEN_ACCENTS
    )
    return _contains_only_words(cells, allowed_chars)


def _contains_only_words(cells: Column, allowed_chars: Iterable[str]) -> Column:
    """Check that every non-null cell is one or more words of ``allowed_chars``, separated by single spaces.

    The character class lists each character, because Java's regex engine uses a lookup table for individual
    characters but tests ranges sequentially.
    """
    char_class = "".join(
        char if char.isalnum() or not char.isascii() else "\\" + char
        for char in allowed_chars
    )
    return concat_ws(" ", cells, lit("")).rlike(rf"^(?:[{char_class}]++ )*+\z")
