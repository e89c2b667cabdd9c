"""A weighted grammar of abusive clauses, composed from five small transducers.

The lexicon maps each word to one or more classes. The insult and threat transducers emit candidate
matches; the target transducer accepts one per path and weights it by its target; and the negation
and reported-speech transducers down-weight matches that are negated or attributed to someone else.
Every word matched on any path counts, so a clause yields one match per insult or threat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import regex

from outreach.llm.transducers import Transducer

LETTERS = r"\p{L}\p{M}"

# Words of each class in English, German, French and Spanish. Training adds further insults.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak idiot idiotic idiots
    imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless
    abschaum arschloch dumm dummkopf trottel versager
    abruti connard crétin débile imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()
_WORD_CLASSES = {
    "harm": """beat burn choke destroy drown hang hurt kill murder punch shoot stab strangle
        töte töten umbringen frapper tuer golpear matar""",
    "intent": "will ll shall should gonna going want wanna werde werden vais allons voy vamos",
    "addressee": "you your yourself yourselves him her them dich euch toi vous usted",
    # Object pronouns that precede their verb.
    "object": "dich euch te vous os",
    "subject": "he she they du ihr tu tú eres",
    "writer": "i we ich wir je j nous yo",
    "urge": "go just please now then and",
    "negator": "not no never neither nor cannot nicht kein keine nie pas jamais nunca",
    "limiter": "just only merely nur seulement solo",
    "reporter": """said says wrote writes called calls claimed told shouted yelled threatened quoted
        sagte nannte schrieb dit traité dijo llamó""",
    "filler": """a an the am is are was were be re m s to all of so such very really just complete
        total utter think have ve had already ein eine bist ist un une es est una""",
}
_SYMBOLS = ("word", "quote", "comma", "insult", *_WORD_CLASSES)
GRAMMAR_WORDS = sorted(
    {word for words in _WORD_CLASSES.values() for word in words.split()}
)

_QUOTES = '"“”„«»'
# Matches a single-line quotation, or captures an unmatched quote such as an inch mark.
_QUOTATION_PATTERN = regex.compile(
    rf"(?<!\w)[{_QUOTES}][^{_QUOTES}\n]*+[{_QUOTES}]|([{_QUOTES}])"
)
_CLAUSE_PATTERN = regex.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = regex.compile(rf"[{LETTERS}]+(?:['’][tT]\b)?|[{_QUOTES},]")
# A transducer flags a matched word by emitting the match kind with this suffix.
_MATCH_SYMBOL = "!"


@dataclass(frozen=True)
class GrammarWeights:
    """Weights for each match kind, and discount factors for negated and reported matches."""

    aimed_insult: float = 1.0
    bare_insult: float = 0.5
    threat: float = 2.0
    negated: float = 0.05
    reported: float = 0.1


def _build_insult_transducer() -> Transducer:
    def arcs(state: str, symbol: str) -> Iterator:
        yield symbol + _MATCH_SYMBOL if symbol == "insult" else symbol, 1.0, state

    return Transducer("any", arcs)


def _build_threat_transducer() -> Transducer:
    """Match a harm verb that follows an intent word or starts a phrase as an imperative."""

    def arcs(state: str, symbol: str) -> Iterator:
        if symbol == "harm" and state == "ready":
            yield "threat" + _MATCH_SYMBOL, 1.0, "idle"
        stays_ready = (
            symbol in ("filler", "negator", "urge", "object") and state == "ready"
        )
        becomes_ready = symbol in ("intent", "quote", "comma")
        yield symbol, 1.0, "ready" if stays_ready or becomes_ready else "idle"

    return Transducer("ready", arcs)


def _build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Accept one match per path and weight it by its target.

    An insult's target may appear anywhere in the clause; a threat requires a person as its object.
    """
    person_symbols = ("addressee", "subject", "object")
    after_match = {("nobody", "insult"): "bare", ("somebody", "insult"): "aimed"}
    after_match |= {
        ("nobody", "threat"): "needs object",
        ("somebody", "threat"): "needs object",
    }
    after_match |= {("has object", "threat"): "threat"}

    def arcs(state: str, symbol: str) -> Iterator:
        if symbol.endswith(_MATCH_SYMBOL):
            next_state = after_match.get((state, symbol.removesuffix(_MATCH_SYMBOL)))
        elif state == "needs object":
            next_state = {"filler": state, "addressee": "threat"}.get(symbol)
        elif state == "has object":
            next_state = state if symbol in ("filler", "intent", "negator") else None
        elif symbol in person_symbols:
            next_state = {"nobody": "somebody", "bare": "aimed"}.get(state, state)
        else:
            next_state = state
        if next_state:
            yield symbol, 1.0, next_state
        if symbol == "object" and next_state == "somebody":
            yield symbol, 1.0, "has object"

    finals = {
        "bare": weights.bare_insult,
        "aimed": weights.aimed_insult,
        "threat": weights.threat,
    }
    return Transducer("nobody", arcs, lambda state: finals.get(state, 0.0))


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Down-weight matches within the scope of a negation.

    The scope extends across function words, up to the next other word or comma. In "not just",
    only the limiter is negated.
    """
    scope_terminators = ("word", "comma", "harm", "limiter", "urge", "writer")

    def arcs(negated: bool, symbol: str) -> Iterator:
        if negated and symbol.endswith(_MATCH_SYMBOL):
            yield f"negated {symbol}", weights.negated, True
        else:
            yield symbol, 1.0, symbol == "negator" or negated and symbol not in scope_terminators

    return Transducer(False, arcs)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Down-weight matches inside quotes or after a reporting verb that is not first-person."""

    def arcs(state: str, symbol: str) -> Iterator:
        if state in ("quoted", "indirect") and symbol.endswith(_MATCH_SYMBOL):
            yield f"reported {symbol}", weights.reported, state
        elif symbol == "quote":
            yield symbol, 1.0, "own" if state == "quoted" else "quoted"
        elif state in ("quoted", "indirect"):
            yield symbol, 1.0, state
        elif symbol == "writer" or (state, symbol) == ("speaking", "filler"):
            yield symbol, 1.0, "speaking"
        else:
            yield symbol, 1.0, (
                "indirect" if (state, symbol) == ("own", "reporter") else "own"
            )

    return Transducer("own", arcs)


def _remove_unmatched_quotes(text: str) -> str:
    return _QUOTATION_PATTERN.sub(lambda match: " " if match[1] else match[0], text)


def build_clause_matcher(
    insults: Mapping[str, float], weights: GrammarWeights = GrammarWeights()
) -> Callable[[str], list[dict]]:
    """Return a function that lists a text's matches: clause `start` and `end`, `kind`, `weight`."""
    stages = (
        _build_insult_transducer(),
        _build_threat_transducer(),
        _build_target_transducer(weights),
        _build_negation_transducer(weights),
        _build_reported_speech_transducer(weights),
    )
    fst = reduce(Transducer.compose, stages).compile(_SYMBOLS)
    lexicon = {",": {"comma": 1.0}} | {quote: {"quote": 1.0} for quote in _QUOTES}
    for word_class, words in _WORD_CLASSES.items():
        for word in words.split():
            lexicon.setdefault(word, {})[word_class] = 1.0
    # Insults also act as fillers, so the path that matches one can skip the others.
    for word, strength in insults.items():
        lexicon.setdefault(word, {"filler": 1.0})["insult"] = strength

    triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in (*insults, *_WORD_CLASSES["harm"].split()):
        triggers.add_word(word)
    triggers.make_automaton()

    def has_trigger(text: str) -> bool:
        return any(triggers.iter(text.lower()))

    def classify_token(token: str) -> Mapping[str, float]:
        word = token.lower()
        return lexicon.get(word) or {
            "negator" if word.endswith(("n't", "n’t")) else "word": 1.0
        }

    def find_matches(text: str) -> list[dict]:
        matches, quote_count = [], 0
        for clause in (
            _CLAUSE_PATTERN.finditer(_remove_unmatched_quotes(text))
            if has_trigger(text)
            else ()
        ):
            clause_text = clause[0]
            if has_trigger(clause_text):
                tokens = ['"'] * (quote_count % 2) + _TOKEN_PATTERN.findall(clause_text)
                matches += [
                    {
                        "start": clause.start(),
                        "end": clause.end(),
                        "kind": kind[:-1],
                        "weight": weight,
                    }
                    for weight, kind in fst.best_marks(
                        list(map(classify_token, tokens)), _MATCH_SYMBOL
                    )
                ]
            # A quotation may span clauses.
            quote_count += sum(map(clause_text.count, _QUOTES))
        return matches

    return find_matches
