"""A weighted finite-state grammar of abusive clauses.

Words are mapped to symbols, which pass through five small transducers: insult, threat, target,
negation and reported speech. Each transition reads an input symbol, emits an output symbol and may
tag it with constructions. The five are composed into a single transducer. A match's weight is the
product of its term weight and its construction weights, and a clause's weight is the sum over its
matches. So "you idiot" scores higher than "idiot", while "you are no idiot" and "he called me an
idiot" score low. Arcs store construction names instead of weights so that all weights can be fitted.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import cache, reduce
from typing import NamedTuple

import ahocorasick
import regex

# A word with an optional English contraction. The pattern behaves the same in Python and the JVM.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’](?:t|re|ll|m|ve|d)(?!\p{L}))?"

# English words and phrases for each symbol. Insults in other languages are learned from labels.
WORDS_BY_SYMBOL = {
    "insult": (
        "asshole, assholes, bastard, bastards, bitch, bitches, clown, clowns, cretin, degenerate,"
        " disgusting, dumb, dumbass, idiot, idiotic, idiots, imbecile, jerk, loser, losers, moron,"
        " moronic, morons, pathetic, scum, scumbag, stupid, trash, vermin, worthless, fuck off,"
        " fuck you, go to hell, piece of shit, shut up, waste of space"
    ),
    "harm": "behead, butcher, choke, hurt, kill, murder, punch, shoot, stab, strangle, torture",
    "threat": "drop dead, go die, hope you die, kill yourself, watch your back, you will die",
    "intent": "deserve, deserves, going to, gonna, shall, should, want to, will",
    "own intent": "i'll, we'll",
    "booster": (
        "absolute, bloody, complete, damn, fucking, really, such, total, totally, utter, no doubt,"
        " no question, no wonder, not just, not only"
    ),
    "target": "he, her, him, she, them, they, they're, you, you're, your, yourself, yourselves",
    "speaker": "i, i'm, i've, me, myself, us, we, we're",
    "negation": (
        "ain't, aren't, can't, cannot, didn't, doesn't, don't, isn't, never, no, nobody, not,"
        " shouldn't, wasn't, weren't, won't, wouldn't"
    ),
    "report": (
        "according to, called, calls, claimed, claims, quoted, reported, said, says, shouted,"
        " told, wrote, yelled"
    ),
    "pause": "but, however",
}
PUNCTUATION_BY_SYMBOL = {"stop": ".!?;。！？", "pause": ",:", "quote": '"“”„«»'}
SYMBOLS = sorted({"word", "menace", *WORDS_BY_SYMBOL, *PUNCTUATION_BY_SYMBOL})
MATCH_KINDS = ("insult", "threat")
STEM_WILDCARD = "*"

# Default multiplier that each construction applies to a match's weight, before fitting on labels.
CONSTRUCTION_WEIGHTS = {
    "boosted": 1.25,
    "set threat": 3.0,
    "aimed threat": 3.0,
    "intent of others": 0.1,
    "aimed insult": 2.0,
    "unaimed insult": 1.0,
    "self-insult": 0.5,
    "negated": 0.05,
    "reported": 0.1,
    "quoted": 0.5,
}

TransitionFunction = Callable[[Hashable, str], tuple[Hashable, str, tuple[str, ...]]]


class Match(NamedTuple):
    """A matched insult or threat, with its term (word, phrase or stem) and its constructions."""

    kind: str
    term: str
    constructions: tuple[str, ...]


class Transducer(NamedTuple):
    """A finite-state transducer with initial state 0.

    ``arcs[state][symbol]`` holds the next state, the output symbol and its constructions.
    """

    arcs: list[dict[str, tuple[int, str, tuple[str, ...]]]]

    @classmethod
    def unfold(
        cls, initial_state: Hashable, transition: TransitionFunction
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``initial_state``."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in SYMBOLS:
                next_state, output, constructions = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, constructions
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def transition(states: tuple[int, int], symbol: str):
            first_state, intermediate, first_tags = self.arcs[states[0]][symbol]
            second_state, output, second_tags = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_tags + second_tags

        return self.unfold((0, 0), transition)


def _insult_transition(is_boosted: bool, symbol: str):
    """Tag an insult as boosted when it directly follows a booster or another insult."""
    tags = ("boosted",) if is_boosted and symbol == "insult" else ()
    return symbol in ("booster", "insult"), symbol, tags


def _threat_transition(reach: int, symbol: str):
    """Emit ``menace`` for a harm verb only within three words after an intent marker."""
    if symbol == "harm":
        return 0, "menace" if reach else "word", ()
    tags = ("set threat",) if symbol == "threat" else ()
    return _advance_scope(reach, symbol, ("intent", "own intent"), 3), symbol, tags


def _target_transition(state: tuple[str, int], symbol: str):
    """Emit ``threat`` when a target follows a ``menace``, and tag insults by their target.

    An intent marker directly after a target is attributed to that person instead of the speaker,
    as in "she will shoot her first film".
    """
    context, reach = state
    if symbol == "target" and context in ("menace", "their menace"):
        intent_tags = ("intent of others",) if context == "their menace" else ()
        return ("target", 5), "threat", ("aimed threat", *intent_tags)
    if symbol == "intent" and state == ("target", 5):
        return ("their intent", 4), symbol, ()
    if symbol == "menace":
        return (
            ("their menace" if context == "their intent" else "menace", 3),
            symbol,
            (),
        )
    if symbol in ("target", "speaker"):
        return (symbol, 5), symbol, ()
    tag_by_context = {
        "target": "aimed insult",
        "their intent": "aimed insult",
        "speaker": "self-insult",
    }
    tags = (
        (tag_by_context.get(context, "unaimed insult"),) if symbol == "insult" else ()
    )
    return (
        (context, reach - 1) if reach > 1 and symbol != "stop" else ("", 0),
        symbol,
        tags,
    )


def _negation_transition(reach: int, symbol: str):
    """Tag matches as negated for up to five words after a negation, within the same phrase."""
    return (
        _advance_scope(reach, symbol, ("negation",), 5),
        symbol,
        ("negated",) if reach else (),
    )


def _reported_speech_transition(state: str, symbol: str):
    """Tag reported speech and quotations so that their matches are down-weighted."""
    tags_by_state = {
        "reporting": ("reported",),
        "cited": ("reported",),
        "quoted": ("quoted",),
    }
    if state in ("cited", "quoted"):
        next_state = "plain" if symbol == "quote" else state
    elif symbol == "quote":
        next_state = "cited" if state == "reporting" else "quoted"
    elif state == "reporting":
        next_state = "plain" if symbol == "stop" else state
    elif symbol == "report":
        next_state = "plain" if state == "own" else "reporting"
    else:
        next_state = "own" if symbol == "speaker" else "plain"
    return next_state, symbol, tags_by_state.get(state, ())


def _advance_scope(
    reach: int, symbol: str, triggers: tuple[str, ...], scope_size: int
) -> int:
    if symbol in triggers:
        return scope_size
    return 0 if symbol in ("stop", "pause") else max(0, reach - 1)


def build_transducers() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    initial_states = {
        _insult_transition: False,
        _threat_transition: 0,
        _target_transition: ("", 0),
        _negation_transition: 0,
        _reported_speech_transition: "plain",
    }
    return [
        Transducer.unfold(state, transition)
        for transition, state in initial_states.items()
    ]


@cache
def grammar() -> Transducer:
    """Return the composition of all five transducers."""
    return reduce(Transducer.then, build_transducers())


def build_symbol_lookup() -> dict[str, str]:
    """Map every built-in word, phrase and punctuation mark to its symbol."""
    word_symbols = {
        word: symbol
        for symbol, words in WORDS_BY_SYMBOL.items()
        for word in words.split(", ")
    }
    return word_symbols | {
        mark: symbol
        for symbol, marks in PUNCTUATION_BY_SYMBOL.items()
        for mark in marks
    }


class ClauseMatcher:
    """Finds abusive clauses.

    ``terms`` maps words, phrases and stems (ending in ``*``) to weights. Built-in terms keep their
    symbol and default to a weight of 1. All other terms are treated as additional insults.
    """

    def __init__(
        self,
        terms: Mapping[str, float],
        constructions: Mapping[str, float] = CONSTRUCTION_WEIGHTS,
    ):
        self._arcs = grammar().arcs
        self._terms = terms
        self._constructions = constructions
        self._symbols = dict.fromkeys(terms, "insult") | build_symbol_lookup()
        stem_lengths = {len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}
        self._stem_lengths = sorted(stem_lengths, reverse=True)
        phrases = "|".join(regex.escape(term) for term in self._symbols if " " in term)
        punctuation = regex.escape("".join(PUNCTUATION_BY_SYMBOL.values()))
        self._tokens = regex.compile(
            rf"(?i)(?:{phrases})\b|{TOKEN_PATTERN}|[{punctuation}]|$"
        )
        self._triggers = ahocorasick.Automaton()
        for term, symbol in self._symbols.items():
            if symbol in (*MATCH_KINDS, "harm"):
                self._triggers.add_word(
                    term.removesuffix(STEM_WILDCARD).split("'")[0], None
                )
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        """Yield the start, end, most severe match kind and weight of each matched clause."""
        for start, end, matches in self.matches(text):
            kind = max((match.kind for match in matches), key=MATCH_KINDS.index)
            yield start, end, kind, sum(map(self._weight, matches))

    def matches(self, text: str) -> Iterator[tuple[int, int, list[Match]]]:
        """Yield the start, end and matches of each clause with at least one match.

        Constructions never span lines, so lines with no trigger term are skipped without running
        the transducer.
        """
        offset = 0
        for line in text.split("\n"):
            if next(self._triggers.iter(line.lower()), None):
                yield from self._run(line, offset)
            offset += len(line) + 1

    def _run(self, line: str, offset: int) -> Iterator[tuple[int, int, list[Match]]]:
        state, start, verb, matches = 0, None, "", []
        for token in self._tokens.finditer(line):
            term, symbol = self._entry(token[0].lower().replace("’", "'"))
            state, output, constructions = self._arcs[state][symbol]
            start = token.start() if start is None else start
            if output == "menace":
                verb = term
            elif output in MATCH_KINDS:
                matches.append(
                    Match(output, verb if symbol == "target" else term, constructions)
                )
            elif output == "stop":
                if matches:
                    yield offset + start, offset + token.end(), matches
                start, matches = None, []

    def _entry(self, word: str) -> tuple[str, str]:
        if symbol := self._symbols.get(word):
            return word, symbol
        for length in self._stem_lengths:
            if symbol := self._symbols.get(stem := word[:length] + STEM_WILDCARD):
                return stem, symbol
        return word, "word" if word else "stop"

    def _weight(self, match: Match) -> float:
        factors = map(self._constructions.get, match.constructions)
        return math.prod(factors, start=self._terms.get(match.term, 1.0))
