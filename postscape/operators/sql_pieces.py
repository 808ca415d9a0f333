"""DuckDB spellings of the text rules, shared by the check queries of the operators.

DuckDB's regex engine (RE2) has no look-ahead, so the bare-domain rule captures the
character after the domain and puts it back.
"""

from postscape.functions.text import URL_TLDS

D_WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
D_WORD = r"\p{L}\p{N}_"


def d_strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{D_WS}]+|[{D_WS}]+$', '', 'g')"


def d_clean(x: str) -> str:
    url = (rf"(?i)(?:https?://|ftp://|www\.)[^{D_WS}]+"
           rf"|[^{D_WS}]+\.(?:{'|'.join(URL_TLDS)})([^{D_WORD}]|$)")
    t = f"regexp_replace({x}, '{url}', '\\1', 'g')"
    t = f"regexp_replace({t}, '@[{D_WORD}]+', '', 'g')"
    t = f"regexp_replace({t}, '[^a-zA-Z0-9{D_WS}]', '', 'g')"
    t = f"regexp_replace({t}, '[{D_WS}]+', ' ', 'g')"
    return f"trim(lower({t}))"


def d_hashtags(x: str) -> str:
    return f"len(regexp_extract_all({x}, '#[{D_WORD}]+'))"
