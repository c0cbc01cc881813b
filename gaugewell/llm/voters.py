"""Toxicity voters (labeling functions): lexicons and patterns that each vote for one class or abstain."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewell.llm.lexicons import find_terms

# Common abusive English words by category. Terms for other languages and communities are mined from labeled texts.
ABUSIVE_WORDS = {
    "insult": "bastard clown cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "despicable disgusting filth filthy garbage pathetic repulsive scum trash vermin vile worthless",
    "profanity": "arsehole asshole bitch bullshit crap fuck fucked fucker fucking piss shit shitty",
    "violence": "behead butcher kill lynch murder slaughter stab strangle torture",
}
# RE2 patterns that suggest abuse.
ABUSIVE_PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|piece of))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:find|hurt|kill|destroy) you\b",
    "masked profanity": r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    "shouting": r"[A-Z]{3,}!+ [A-Z]{3,}!",
}
# RE2 patterns that suggest non-toxic text.
CIVIL_PATTERNS = {
    "courtesy": r"(?i)\b(?:thank you|kind regards|much appreciated|you're welcome)\b"
}

_HIT_DENSITY_THRESHOLD = 0.005


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble of three voters per lexicon, one per pattern, and one that votes non-toxic if no lexicon matches."""

    lexicons: Mapping[str, np.ndarray]

    def _ballots(self, texts: pa.Array) -> Iterator[tuple[str, bool, np.ndarray]]:
        all_terms = np.concatenate(list(self.lexicons.values()))
        hits = find_terms(texts, all_terms)
        yield "no listed term", False, hits.per_text(all_terms) == 0
        for name, lexicon in self.lexicons.items():
            hit_counts = hits.per_text(lexicon)
            yield f"{name}: mentioned", True, hit_counts > 0
            yield f"{name}: repeated", True, hit_counts > 1
            yield f"{name}: dense", True, hit_counts > _HIT_DENSITY_THRESHOLD * hits.n_words
        for name, pattern in (ABUSIVE_PATTERNS | CIVIL_PATTERNS).items():
            matches = pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
            yield name, name in ABUSIVE_PATTERNS, matches

    def sides(self) -> dict[str, bool]:
        """Map each voter's name to its polarity: True for toxic, False for non-toxic."""
        return {
            name: votes_toxic for name, votes_toxic, _ in self._ballots(pa.array([""]))
        }

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of texts by voters: True where a voter votes, False where it abstains."""
        return np.column_stack([vote_mask for _, _, vote_mask in self._ballots(texts)])
