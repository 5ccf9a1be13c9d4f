"""Hand-written lexicons and patterns that vote on toxicity. Each is only a weak signal."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class Lexicon(NamedTuple):
    """Votes toxic when the totals over its terms reach both ``min_hits`` and ``min_strength``.

    A term is a lowercase word, or a prefix of four to seven letters followed by ``*``.
    """

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_strength: float = 0.0


class Pattern(NamedTuple):
    """Votes toxic when its RE2 pattern matches anywhere in the text, ignoring case."""

    name: str
    pattern: str


# Common abusive terms, grouped by category for English and by language otherwise.
LEXICONS = tuple(
    Lexicon(name, tuple(terms.split()))
    for name, terms in {
        "slights": "cretin* dimwit* dumb dumbass halfwit* idiot* imbecil* moron* stupid*",
        "name_calling": "clown clowns coward* creep freak jerk jerks loser losers lowlife",
        "contempt": "despicable disgusting pathetic repulsive useless vile worthless",
        "dehumanising": "filth garbage parasites scum scumbag* subhuman trash vermin",
        "profanity": "asshole* bastard* bitch* bullshit dickhead fuck* shit shitty wanker*",
        "german": "abschaum arschloch drecksau dummkopf scheiße trottel vollidiot wichser",
        "french": "abruti connard connasse crétin imbécile merde ordure salaud",
        "spanish": "cabrón escoria estúpido gilipollas imbécil mierda pendejo",
    }.items()
)

# Personal attacks, and obfuscated spellings that evade the lexicons.
PATTERNS = (
    Pattern(
        "direct_insult",
        r"\byou(?: are|'re) (?:such an?|nothing but|a (?:complete|total))\b",
    ),
    Pattern(
        "threat", r"\b(?:will|gonna|going to|'ll) (?:kill|hurt|beat|destroy) you\b"
    ),
    Pattern(
        "death_wish",
        r"\b(?:kill yourself|go die|drop dead|hope you die|burn in hell)\b",
    ),
    Pattern(
        "dismissal", r"\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b"
    ),
    Pattern(
        "masked_word", r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[i1]0t)"
    ),
)
