"""A weighted finite-state grammar that detects abusive language in clauses rather than isolated words.

A lexicon maps each token to a symbol. Five small transducers, for targets, insults, threats, negation and
reported speech, are composed into a single transducer that reads the symbols and marks matches. Arcs are labelled
with weight names, whose values can be learnt. A match's score is the product of the weights on its own arc, the next
arc, and the arc that ends its clause: "you are an idiot" scores higher than "idiot", while "you are not an idiot" and
"she said he is an idiot" score much lower.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

SYMBOLS = range(16)
WORD, INSULT, INTENSIFIER, INTENT, HARM, MISHAP, QUALIFIER, TARGET, NEGATOR, REPORT = (
    SYMBOLS[:10]
)
OPEN_QUOTE, CLOSE_QUOTE, COMMA, STOP, LINE_END, MATCH = SYMBOLS[10:]
CLAUSE_ENDS = (STOP, LINE_END)
PHRASE_ENDS = (COMMA, *CLAUSE_ENDS)

# Seed tokens for each symbol, in English, German, French and Spanish.
SEED_TOKENS = {
    INSULT: """idiot idiots moron morons imbecile stupid dumb loser losers scum pathetic worthless disgusting bastard
        asshole jerk cretin scumbag dimwit dummkopf trottel arschloch abschaum abruti crétin connard imbécile idiota
        imbécil estúpido gilipollas""",
    INTENSIFIER: "absolute bloody complete fucking total utter verdammter dreckiger sale gros maldito puto",
    INTENT: "will i'll we'll gonna going shall should must deserve deserves werde werden sollst vais allons voy vamos",
    HARM: "kill murder stab shoot strangle torture töten umbringen tuer crever matar",
    MISHAP: "hurt beat die suffer sterben frapper mourir golpear morir",
    QUALIFIER: "at of from by beim aux de al",
    TARGET: """you you're your yourself he he's she she's him her they they're them du dich dir tu te toi vous tú eres
        usted""",
    NEGATOR: """not no never isn't aren't wasn't ain't don't doesn't won't wouldn't nicht kein keine nie pas jamais
        nunca""",
    REPORT: "said says told called wrote claimed shouted yelled quoted sagte nannte schrieb dit écrit dijo llamó",
    OPEN_QUOTE: "«",
    CLOSE_QUOTE: "»",
    COMMA: ", :",
    STOP: ". ! ? ;",
    LINE_END: "¶",
}
# Default arc weights, used until they are fitted to labelled data.
PRIOR_WEIGHTS = {
    "insult": 1.0,
    "intensified": 1.5,
    "threat": 2.0,
    "qualified": 0.1,
    "aimed": 1.5,
    "negated": 0.1,
    "reported": 0.15,
    "quoted": 0.15,
}

# (next state, output symbol, weight names)
Arc = tuple[Hashable, int, Sequence[str]]
# A transducer maps a state and an input symbol to an arc. Each starts in state 0 and resets to it at the end of a line.
Transducer = Callable[[Hashable, int], Arc]


def target(aimed: int, symbol: int) -> Arc:
    """Label a clause as "aimed" if it refers to a person."""
    if symbol in CLAUSE_ENDS:
        return 0, symbol, ["aimed"] if aimed else []
    return int(aimed or symbol == TARGET), symbol, []


def insult(intensified: int, symbol: int) -> Arc:
    """Match an insult, and label it "intensified" if it directly follows an intensifier."""
    if symbol == INSULT:
        return 0, MATCH, ["insult", "intensified"] if intensified else ["insult"]
    return int(symbol == INTENSIFIER), symbol, []


def threat(state: Hashable, symbol: int) -> Arc:
    """Match an intent, a target and a harm or mishap, in any order, with gaps of at most two words.

    A mishap match directly followed by a qualifier is labelled "qualified", as it is benign: "I will beat you at chess".
    """
    if state == MISHAP and symbol == QUALIFIER:
        return 0, symbol, ["qualified"]
    seen, gap = state if isinstance(state, tuple) else (frozenset(), 0)
    if symbol not in (INTENT, TARGET, HARM, MISHAP):
        return (
            (seen, gap + 1) if seen and gap < 2 and symbol not in PHRASE_ENDS else 0,
            symbol,
            [],
        )
    seen |= {symbol}
    if seen > {INTENT, TARGET}:
        return 0 if HARM in seen else MISHAP, MATCH, ["threat"]
    return (seen, 0), symbol, []


def negation(reach: int, symbol: int) -> Arc:
    """Label a match as "negated" if it is within three words after a negator in the same phrase."""
    if symbol == NEGATOR:
        return 3, symbol, []
    return (
        0 if symbol in PHRASE_ENDS else max(reach - 1, 0),
        symbol,
        ["negated"] if reach and symbol == MATCH else [],
    )


def reported_speech(opener: int, symbol: int) -> Arc:
    """Label a match as "reported" after a reporting verb in the same clause, or "quoted" inside quotes on the same line."""
    if symbol == OPEN_QUOTE or (symbol == REPORT and not opener):
        return symbol, symbol, []
    terminators, weight_name = (
        ((CLOSE_QUOTE, LINE_END), "quoted")
        if opener == OPEN_QUOTE
        else (CLAUSE_ENDS, "reported")
    )
    return (
        0 if symbol in terminators else opener,
        symbol,
        [weight_name] if opener and symbol == MATCH else [],
    )


GRAMMAR = (target, insult, threat, negation, reported_speech)


@dataclass(frozen=True)
class CompiledTransducer:
    """A transducer compiled to lookup tables. A state id is the index of its first arc, so `state + symbol` indexes an arc."""

    next_states: list[int]
    writes_match: np.ndarray
    labels: np.ndarray
    """The weights on each arc, as a bitmask with one bit per entry of `PRIOR_WEIGHTS`."""
    kinds: np.ndarray
    """Bitmasks of all weight combinations that a match may have, in ascending order."""

    def exponents(self) -> np.ndarray:
        """Return a 0/1 indicator matrix with one row per match kind and one column per weight."""
        return self.kinds[:, None] >> np.arange(len(PRIOR_WEIGHTS)) & 1

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's position, clause end position and index into `kinds`. The input must be complete lines."""
        next_states = self.next_states
        arcs = np.fromiter(
            accumulate(symbols.tolist(), lambda arc, symbol: next_states[arc] + symbol),
            np.int64,
            len(symbols),
        )
        is_match = self.writes_match[arcs]
        labels = self.labels[arcs]
        matches = np.flatnonzero(is_match)
        clause_ends = np.flatnonzero(np.isin(symbols, CLAUSE_ENDS))
        clause_ends = clause_ends[np.searchsorted(clause_ends, matches)]
        weight_masks = (
            labels[matches]
            | labels[matches + 1] * ~is_match[matches + 1]
            | labels[clause_ends]
        )
        return matches, clause_ends, np.searchsorted(self.kinds, weight_masks)


def compose(transducers: Sequence[Transducer]) -> CompiledTransducer:
    """Compose transducers by product construction: each reads the previous one's output, and arc weights are combined."""
    weight_bits = {name: 1 << index for index, name in enumerate(PRIOR_WEIGHTS)}
    states = [(0,) * len(transducers)]
    state_ids, arcs = {states[0]: 0}, []
    for state in states:
        for symbol in SYMBOLS:
            next_substates, label = [], 0
            for transducer, substate in zip(transducers, state, strict=True):
                substate, symbol, weight_names = transducer(substate, symbol)
                next_substates.append(substate)
                label |= sum(map(weight_bits.get, weight_names))
            if (next_state := tuple(next_substates)) not in state_ids:
                state_ids[next_state] = len(states) * len(SYMBOLS)
                states.append(next_state)
            arcs.append((state_ids[next_state], symbol == MATCH, label))
    next_states, writes_match, labels = map(np.array, zip(*arcs, strict=True))
    match_labels = set(labels[writes_match])
    other_labels = set(labels[~writes_match])
    kinds = sorted(
        {
            first | second | third
            for first in match_labels
            for second in other_labels
            for third in other_labels
        }
    )
    return CompiledTransducer(
        next_states.tolist(), writes_match, labels, np.array(kinds, np.int64)
    )
