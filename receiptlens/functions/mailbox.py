"""The mailbox grammar, written as regular expressions.

A mailbox is a name-addr (a phrase, optional blanks, then ``<addr-spec>``) or a
bare addr-spec ``local@domain`` without blanks.  ``local`` is dot-separated
atoms or one quoted string; ``domain`` is dot-separated atoms or a ``[...]``
literal.  An atom is a run of characters other than space, ASCII controls and
``()<>@,;:\\".[]``; non-ASCII characters count as atom characters.  A phrase is
atoms and quoted strings separated by blanks.

The syntax is shared by Java regular expressions (Spark) and RE2 (DuckDB), and
quoted strings use the unrolled form so that Java does not recurse per
character on long input.
"""

ATOM = r'[^ \x00-\x1f\x7f()<>@,;:\\".\[\]]+'
QUOTED = r'"[^"\\]*(?:\\.[^"\\]*)*"'
DOT_ATOMS = ATOM + r"(?:\." + ATOM + r")*"
LOCAL = "(?:" + DOT_ATOMS + "|" + QUOTED + ")"
DOMAIN = "(?:" + DOT_ATOMS + r"|\[[^\[\]\\]*\])"
ADDR_SPEC = LOCAL + "@" + DOMAIN
WORD = "(?:" + ATOM + "|" + QUOTED + ")"
PHRASE = WORD + r"(?:[ \t]+" + WORD + ")*"
NAME_ADDR = PHRASE + r"[ \t]*<" + ADDR_SPEC + ">"

# Leftmost mailbox in a text; at one position a name-addr wins over a bare address.
MAILBOX_PATTERN = "(?:" + NAME_ADDR + "|" + ADDR_SPEC + ")"

# A whole cleaned mailbox that is a name-addr: group 1 the phrase, group 2 the addr-spec.
NAME_ADDR_PARTS_PATTERN = "^(" + PHRASE + r")[ \t]*<(" + ADDR_SPEC + ")>$"
