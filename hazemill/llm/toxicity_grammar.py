"""A grammar for abusive clauses, composed from five weighted finite-state transducers.

The input is a clause's sequence of word classes. The first two transducers detect insults and
threats, emitting one weighted symbol per match. The next two cancel that weight for negation or
reported speech, and the last adds weight to insults that have a target.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import partial, reduce
from typing import Any

# Lexicon by word class. A "slight" only counts as an insult when it refers to a person.
WORD_CLASSES = {
    "abuse": """idiot idiots moron morons imbecile cretin stupid loser losers scum scumbag asshole
        bastard bitch dumbass dimwit""",
    "slight": """trash garbage filth pig rat clown joke fool freak failure disgrace dumb ugly
        useless worthless pathetic disgusting""",
    "violence": "kill murder hurt beat stab shoot strangle punch destroy",
    "harm": "die suffer rot burn bleed regret",
    "intent": "will would shall should gonna going must deserve deserves i'll we'll",
    "target": "you you're your yourself yourselves he she him her they they're them",
    "link": "a an the am are is was were be to such so just really total complete",
    "negator": "not no never hardly nobody don't doesn't isn't aren't wasn't won't wouldn't",
    "contrast": "but however yet",
    "reporter": "said says wrote told called calls claimed shouted quoted reported",
    "speaker": "i we",
    "quote": '" “ ” „ « »',
}
WORD, INSULT, THREAT = "word", "insult", "threat"

# Prior log-odds contributed by each pattern.
PATTERN_WEIGHTS = {
    INSULT: 2.0,
    THREAT: 6.0,
    "aimed": 3.0,
    "denied": 0.1,
    "reported": 0.5,
}

# Number of subsequent words that a word affects, excluding "link" words.
_SCOPE = 3

# Weights can be any additive type: scalars for scoring, or one-hot vectors for counting patterns.
Weights = Mapping[str, Any]
Arc = tuple[Hashable, str, Any]


class Transducer:
    """A deterministic transducer where `arcs[state][symbol]` is (next state, output, weight)."""

    def __init__(self, start: Hashable, transition: Callable[[Any, str], Arc]) -> None:
        """Build the transition table for all states reachable from `start`, which gets id 0."""
        self.arcs: list[dict[str, Arc]] = []
        states, state_ids = [start], {start: 0}
        for state in states:
            self.arcs.append({})
            for symbol in (*WORD_CLASSES, WORD, INSULT, THREAT):
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1][symbol] = state_ids[next_state], output, weight

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into `other` and sums their weights."""

        def composed_transition(states: tuple[int, int], symbol: str) -> Arc:
            next_state, intermediate, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (next_state, other_next_state), output, weight + other_weight

        return Transducer((0, 0), composed_transition)

    def weigh(self, symbols: Iterable[str]) -> Any:
        state = total = 0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total = total + weight
        return total


def build_clause_grammar(weights: Weights) -> Transducer:
    stages = [
        (False, _insult_transition),
        (("intent", 1), _threat_transition),
        (0, _negation_transition),
        ("own", _reported_speech_transition),
        ((WORD, 0), _target_transition),
    ]
    transducers = [
        Transducer(start, partial(transition, weights)) for start, transition in stages
    ]
    return reduce(Transducer.compose, transducers)


def _insult_transition(weights: Weights, of_someone: bool, symbol: str) -> Arc:
    """Match abuse anywhere, or a slight after a target and optional links ("you are a joke")."""
    if symbol == "abuse" or (symbol == "slight" and of_someone):
        return of_someone, INSULT, weights[INSULT]
    return symbol == "target" or (symbol == "link" and of_someone), symbol, 0


def _threat_transition(weights: Weights, state: tuple[str, int], symbol: str) -> Arc:
    """Match threats such as "I will hurt you", "you should die" or a clause-initial imperative."""
    context, _ = state
    if (context, symbol) in (("violence", "target"), ("doomed", "harm")):
        return (WORD, 0), THREAT, weights[THREAT]
    if symbol == "violence" and context in ("intent", "doomed"):
        return ("violence", 1), symbol, 0
    if symbol == "intent":
        return (
            ("doomed" if context in ("target", "doomed") else "intent", _SCOPE),
            symbol,
            0,
        )
    return (
        ("target", 1) if symbol == "target" else _decrement_scope(state, symbol),
        symbol,
        0,
    )


def _negation_transition(weights: Weights, left: int, symbol: str) -> Arc:
    if symbol in (INSULT, THREAT) and left:
        return left - 1, WORD, weights["denied"] - weights[symbol]
    scopes = {"negator": _SCOPE, "contrast": 0, "link": left}
    return scopes.get(symbol, max(left - 1, 0)), symbol, 0


def _reported_speech_transition(weights: Weights, voice: str, symbol: str) -> Arc:
    """Discount matches inside quotes or after a reporting verb that is not in the first person."""
    if symbol in (INSULT, THREAT) and voice in ("quoted", "reported"):
        return voice, WORD, weights["reported"] - weights[symbol]
    if symbol == "quote":
        voice = "own" if voice == "quoted" else "quoted"
    elif voice == "reported":
        voice = "own" if symbol == "contrast" else voice
    elif (voice, symbol) == ("own", "reporter"):
        voice = "reported"
    elif voice != "quoted":
        voice = "speaker" if symbol == "speaker" else "own"
    return voice, symbol, 0


def _target_transition(weights: Weights, state: tuple[str, int], symbol: str) -> Arc:
    """Add weight when an insult and a target occur near each other, in either order."""
    if {state[0], symbol} == {INSULT, "target"}:
        return ("target", _SCOPE), symbol, weights["aimed"]
    return (
        (
            (symbol, _SCOPE)
            if symbol in (INSULT, "target")
            else _decrement_scope(state, symbol)
        ),
        symbol,
        0,
    )


def _decrement_scope(state: tuple[str, int], symbol: str) -> tuple[str, int]:
    context, remaining = state
    remaining -= symbol != "link"
    return (context, remaining) if remaining > 0 else (WORD, 0)
