"""Read a molecule's structure text (OpenSMILES) and describe it by its chains of atoms."""

from __future__ import annotations

import re

_TOKEN = re.compile(
    r"""(?P<plain>Cl|Br|[BCNOPSFI]|[bcnops]|\*)
    | \[ \d* (?P<element>[A-Z][a-z]?|se|as|[bcnops]|\*) (?:@(?:@|(?:TH|AL)[12]|SP[123]|(?:TB|OH)\d\d?)?)? (?:H\d?)? (?:\+\+|--|[+-]\d{0,2})? (?::\d+)? \]
    | (?P<bond>[-=\#$:/\\]) | (?P<ring>\d|%\d\d) | (?P<open>\() | (?P<close>\)) | (?P<dot>\.)""",
    re.VERBOSE,
)
_ELEMENTS = frozenset(
    """H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu
    Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr
    Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og b c n o p s se as *""".split()
)


def read_structure(text: str) -> tuple[list[str], dict[int, dict[int, str]]] | None:
    """The atoms by symbol, aromatic ones in lower case, and each atom's bonds; None if the text is malformed.

    White space ends a structure. Hydrogen counts, charges, isotopes and stereo marks are read but not kept.
    """
    text = re.split(r"[ \t\r\n]", text, maxsplit=1)[0]
    atoms: list[str] = []
    bonds: dict[int, dict[int, str]] = {}
    rings: dict[int, tuple[int, str]] = {}
    stack: list[int] = []
    at, bond, previous = 0, "", "start"

    def join(a: int, b: int, kind: str) -> bool:
        if a == b or b in bonds[a]:
            return False
        kind = kind or (":" if atoms[a].islower() and atoms[b].islower() else "-")
        bonds[a][b] = bonds[b][a] = kind
        return True

    end = -1  # the atom that the next one is bonded to
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None:
            return None
        at, kind, value = token.end(), token.lastgroup, token[token.lastgroup]
        if kind in ("plain", "element"):
            if value not in _ELEMENTS:
                return None
            atoms.append(value)
            bonds[len(atoms) - 1] = {}
            if end >= 0 and previous != "dot" and not join(end, len(atoms) - 1, bond):
                return None
            end, bond, kind = len(atoms) - 1, "", "atom"
        elif kind == "bond":
            if previous not in ("atom", "ring", "open", "close"):
                return None
            bond = "-" if value in "/\\" else value
        elif kind == "ring":
            # A ring mark follows its atom, before any branch.
            if previous not in ("atom", "ring") and not (previous == "bond" and before in ("atom", "ring")):
                return None
            number = int(value.lstrip("%"))
            if number in rings:
                other, written = rings.pop(number)
                if (written and bond and written != bond) or not join(other, end, bond or written):
                    return None
            else:
                rings[number] = (end, bond)
            bond = ""
        elif kind == "open":
            if previous not in ("atom", "ring", "close"):
                return None
            stack.append(end)
        elif kind == "close":
            if not stack or previous not in ("atom", "ring", "close"):
                return None
            end = stack.pop()
        elif previous not in ("atom", "ring", "close", "open"):  # a dot
            return None
        before, previous = previous, kind
    if rings or stack or previous not in ("atom", "ring", "close"):
        return None
    return atoms, bonds


def atom_chains(text: str, longest: int = 6) -> list[str] | None:
    """Every distinct chain of one to ``longest`` bonded atoms, none twice in a chain, the same read either way.

    Hydrogen atoms are left out. None if the text is malformed.
    """
    structure = read_structure(text)
    if structure is None:
        return None
    atoms, bonds = structure
    found: set[str] = set()

    def grow(chain: list[int], forth: tuple[str, ...]) -> None:
        found.add("".join(min(forth, forth[::-1])))
        if len(chain) < longest:
            for atom, bond in bonds[chain[-1]].items():
                if atom not in chain and atoms[atom] != "H":
                    grow([*chain, atom], (*forth, bond, atoms[atom]))

    for i, symbol in enumerate(atoms):
        if symbol != "H":
            grow([i], (symbol,))
    return sorted(found)
