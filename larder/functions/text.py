"""Text expressions shared by indexing, search, pantry matching and dialogs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space removed around items: Unicode White_Space plus U+001C..U+001F, the set a
# Python str.strip() removes.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
STRIP_PATTERN = rf"^{_WS}+|{_WS}+\z"

# Search tokens: maximal runs of letters, combining marks, decimal digits and '_', where
# two runs joined by a single apostrophe (' or U+2019) form one token.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+(?:['’][\p{L}\p{M}\p{Nd}_]+)*"

# Reply sent when a search finds nothing.
NO_RESULT_REPLY = "Sorry, no recipes found for your criteria. Try different groceries or meal type."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode White_Space and U+001C..U+001F)."""
    return F.regexp_replace(_col(c), F.lit(STRIP_PATTERN), F.lit(""))


def split_groceries(text) -> Column:
    """Split a grocery answer at every comma and strip each piece.

    Empty pieces, repeats and case are kept; a null text gives a null list.
    """
    return F.transform(F.split(_col(text), ",", -1), strip_ws)


def normalize_items(items) -> Column:
    """Normalise a list into a set: strip, Unicode lower-case, distinct, sorted by code point.

    A null list is empty, null elements are skipped and '' stays a member.
    """
    cleaned = F.transform(F.filter(F.coalesce(_col(items), F.array().cast("array<string>")),
                                   lambda x: x.isNotNull()),
                          lambda x: F.lower(strip_ws(x)))
    return F.array_sort(F.array_distinct(cleaned))


def analyze_text(c) -> Column:
    """Tokenise a text: Unicode lower-case, then the word runs of TOKEN_PATTERN, in order.

    A null text gives null.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def analyze_list(c) -> Column:
    """Tokenise a list of texts: the tokens of its non-null elements, in element order.

    Elements are joined with a space, which separates tokens, so element boundaries
    never merge two tokens. A null list gives null.
    """
    return analyze_text(F.array_join(_col(c), " "))


def py_repr_list(c) -> Column:
    """Render a list of strings the way Python prints it: ['a', None, 'b'], or None.

    Strings are quoted with single quotes and not escaped.
    """
    items = F.transform(_col(c), lambda x: F.coalesce(F.concat(F.lit("'"), x, F.lit("'")), F.lit("None")))
    return F.when(_col(c).isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))


def _or_none(c) -> Column:
    return F.coalesce(_col(c), F.lit("None"))


def recipe_lines(title, ingredients, instructions) -> Column:
    """The three recipe lines: title, 'Ingredients: [...]', 'Instructions: ...'."""
    return F.concat(_or_none(title), F.lit("\nIngredients: "), py_repr_list(ingredients),
                    F.lit("\nInstructions: "), _or_none(instructions))


def format_reply(has_hit, title, ingredients, instructions) -> Column:
    """The bot's answer: 'Best match: ' and the recipe lines, or the no-result sentence."""
    return F.when(_col(has_hit), F.concat(F.lit("Best match: "),
                                          recipe_lines(title, ingredients, instructions))
                  ).otherwise(F.lit(NO_RESULT_REPLY))


def format_card(title, ingredients, instructions, missing=None) -> Column:
    """A recipe card: the recipe lines, plus 'Missing ingredients: a, b' when any are missing."""
    card = recipe_lines(title, ingredients, instructions)
    if missing is None:
        return card
    m = _col(missing)
    return F.concat(card, F.when(F.coalesce(F.size(m), F.lit(0)) > 0,
                                 F.concat(F.lit("\nMissing ingredients: "), F.array_join(m, ", "))
                                 ).otherwise(F.lit("")))
