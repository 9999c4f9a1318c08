"""Spark SQL text for large literal lists.

A list of thousands of literals built from Python costs one JVM round trip per
literal; as SQL text it is parsed in one call.  Used for IN lists, which Spark
plans as hash-set lookups (INSET).
"""


def quote(s: str) -> str:
    """A Spark SQL string literal holding `s` exactly (backslash escapes)."""
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or ord(ch) == 0x7f:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def in_list(values) -> str:
    """`IN (...)` operand list for string values."""
    return "(" + ", ".join(quote(v) for v in values) + ")"
