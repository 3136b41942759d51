"""Convert wildcard patterns to regular expressions, and extract required literals for regex indexing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, translate

# Matches one Java regex token and its quantifier. Constructs that could change how the rest is parsed, such as
# nested classes, quoting, numeric escapes and most flags, are deliberately unsupported and abort tokenization.
_REGEX_TOKEN_PATTERN = re.compile(
    r"""
    (?: (?P<opening> \( (?: \?[ims]*: | \?<\w+> | (?!\?) ) )
      | (?P<closing> \) )
      | (?P<bar> \| )
      | \(\?[ims]+\) | \[ \^?+ (?: \\[^Qc] | [^\\\[\]] )+ \] | \\[AbBdDhHRsSvVwWzZnrt] | \\[pP]\{\w+\} | [.^$]
      | (?P<literal> \\[^0-9A-Za-z] | [^\\\[(?*+{] )
    )
    (?P<quantifier> (?: [?*+] | \{ \d+ (?: , \d* )? \} ) [?+]? )?
    """,
    re.VERBOSE | re.DOTALL,
)
_NO_REQUIRED_LITERALS = frozenset({""})


def quote_regex(text: Column) -> Column:
    """Escape regex metacharacters so the text is matched literally."""
    return regexp_replace(text, r"[\\\[\]{}().*+?^$|]", r"\\$0")


def wildcards_to_regex(pattern: Column) -> Column:
    """Convert a ``LIKE`` pattern without escapes to a regex: ``%`` matches any string and ``_`` one character."""
    body = replace(translate(quote_regex(pattern), "_", "."), lit("%"), lit(".*"))
    return concat(lit(r"(?s)\A"), body, lit(r"\z"))


def extract_required_literals(pattern: str) -> list[set[frozenset[str]]]:
    """Return the literal sets for each regex alternative. A match must contain one literal from each of its sets.

    This guarantee ignores ASCII case. For ``(Gym|Shop).*Closure|Masks?``, the first alternative yields two sets,
    ``{Gym, Shop}`` and ``{Closure}``, and the second yields ``{Mask}``. If no required literal can be determined,
    the only set contains the empty string.
    """
    # Each open group holds its branches, and each branch its literal sets so far. The last set is still being built.
    group_stack = [[[_NO_REQUIRED_LITERALS]]]
    position = 0
    while position < len(pattern):
        token = _REGEX_TOKEN_PATTERN.match(pattern, position)
        if token is None or (token["closing"] and len(group_stack) == 1):
            return [{_NO_REQUIRED_LITERALS}]
        position = token.end()
        quantifier = token["quantifier"] or ""
        is_required = not quantifier.startswith(("?", "*", "{0"))
        if token["opening"]:
            group_stack.append([[_NO_REQUIRED_LITERALS]])
        elif token["bar"]:
            group_stack[-1].append([_NO_REQUIRED_LITERALS])
        else:
            group_literals = (
                _merge_best_literals(group_stack.pop())
                if token["closing"]
                else _NO_REQUIRED_LITERALS
            )
            literal_sets = group_stack[-1][-1]
            if token["literal"] and is_required:
                literal_sets[-1] = frozenset(
                    prefix + token["literal"][-1] for prefix in literal_sets[-1]
                )
            if quantifier or not token["literal"]:
                literal_sets += [
                    group_literals if is_required else _NO_REQUIRED_LITERALS,
                    _NO_REQUIRED_LITERALS,
                ]
    return (
        [
            set(branch) - {_NO_REQUIRED_LITERALS} or {_NO_REQUIRED_LITERALS}
            for branch in group_stack[0]
        ]
        if len(group_stack) == 1
        else [{_NO_REQUIRED_LITERALS}]
    )


def _merge_best_literals(branches: list[list[frozenset[str]]]) -> frozenset[str]:
    literals = frozenset().union(
        *[
            max(branch, key=lambda literal_set: min(map(len, literal_set)))
            for branch in branches
        ]
    )
    return _NO_REQUIRED_LITERALS if "" in literals else literals
