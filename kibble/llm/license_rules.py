"""Signature rules for license statements, matched on words in lower case with one space between them.

In patterns ``L`` stands for "license" in any English or French spelling and ``V`` for an optional
"version" before a number. A rule is only tried on texts that have all of its ``needs`` as words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Kinds of evidence, the more telling first, with how certain each makes the label.
KINDS = {"tag": 1.0, "notice": 0.95, "link": 0.9, "grant": 0.85, "name": 0.7, "phrase": 0.5, "claim": 0.4}


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    pattern: str
    needs: tuple[str, ...]

    def compiled(self) -> re.Pattern[bytes]:
        """Finds the rule's words behind a space and before one."""
        pattern = re.sub(r"\bL\b", "licen[cs]e", re.sub(r"\bV(?=[ 0-9(])", "(?:version |v ?)?", self.pattern))
        return re.compile(f" (?:{pattern})(?= )".encode())


#: Places of these words always count, whatever surrounds them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses by SPDX identifier: the words their names need, and how the names are written.
LICENSES = """
0bsd | bsd | (?:zero clause|0 clause) bsd(?: L)?
afl-3.0 | academic | academic free L V3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public L(?: V3(?: 0)?)?
apache-1.1 | apache | apache (?:software )?L V1 1
apache-2.0 | apache | apache (?:software )?L V2(?: 0)?|apache 2(?: 0)? L
apsl-2.0 | apple | apple public source L(?: V2(?: 0)?)?
artistic-1.0 | artistic | artistic L(?: V1(?: 0)?)?
artistic-2.0 | artistic | artistic L V2(?: 0)?
beerware | beer | (?:the )?beer ware(?: L)?
bittorrent-1.1 | bittorrent | bittorrent open source L(?: V1 1)?
blueoak-1.0.0 | oak | blue oak model L(?: V?1 0 0)?
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd(?: L)?|bsd 2 clause(?: L)?
bsd-3-clause | bsd | (?:new|revised|modified|3 clause|three clause) bsd(?: L)?|bsd 3 clause(?: L)?
bsd-4-clause | bsd | (?:original|4 clause|four clause) bsd(?: L)?|bsd 4 clause(?: L)?
bsl-1.0 | boost | boost software L(?: V1(?: 0)?)?
busl-1.1 | business | business source L(?: V1 1)?
cddl-1.0 | cddl | cddl(?: V1(?: 0)?)?
cddl-1.1 | cddl | cddl V1 1
cecill-2.1 | cecill | cecill(?: L)?(?: V2(?: 1)?)?
cecill-b | cecill | cecill b(?: L)?
cecill-c | cecill | cecill c(?: L)?
cpal-1.0 | attribution | common public attribution L(?: V1(?: 0)?)?
cpl-1.0 | common | common public L(?: V1(?: 0)?)?
ecl-2.0 | educational | educational community L(?: V2(?: 0)?)?
efl-2.0 | eiffel | eiffel forum L(?: V2)?
elastic-2.0 | elastic | elastic L(?: V2(?: 0)?)?
epl-1.0 | eclipse | eclipse public L(?: V1(?: 0)?)?
epl-2.0 | eclipse | eclipse public L V2(?: 0)?
eupl-1.1 | european | european union public L V1 1
eupl-1.2 | european | european union public L(?: V1 2)?
gfdl-1.2 | documentation | (?:gnu )?free documentation L V1 2
gfdl-1.3 | documentation | (?:gnu )?free documentation L(?: V1 3)?
gpl-1.0 | general | (?:gnu )?general public L V1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public L V2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public L V3(?: 0)?
hpnd | historical | historical permission notice and disclaimer
ijg | jpeg | independent jpeg group L
intel | intel | intel open source L
ipl-1.0 | ibm | ibm public L(?: V1(?: 0)?)?
isc | isc | isc L
json | json | json L
lgpl-2.0 | library | (?:gnu )?library general public L(?: V2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public L(?: V2 1)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public L V3(?: 0)?
libpng | libpng | libpng L
lppl-1.3c | latex | latex project public L(?: V1 3c?)?
mit | mit | (?:the )?mit(?: x11)? L
mit-0 | mit | mit no attribution(?: L)?|mit 0 L
mpl-1.0 | mozilla | mozilla public L V1(?: 0)?
mpl-1.1 | mozilla | mozilla public L V1 1
mpl-2.0 | mozilla | mozilla public L(?: V2(?: 0)?)?
ms-pl | microsoft | microsoft public L
ms-rl | microsoft | microsoft reciprocal L
ncsa | illinois | (?:university of illinois|uiuc) ncsa(?: open source L)?
odbl-1.0 | database | (?:odc )?open (?:data commons open )?database L(?: V1(?: 0)?)?
odc-by-1.0 | commons | open data commons attribution L(?: V1(?: 0)?)?
ofl-1.1 | font | (?:sil )?open font L(?: V1 1)?
oldap-2.8 | openldap | openldap public L(?: V2 8)?
openssl | openssl | (?:dual )?openssl(?: ssleay)? L
osl-3.0 | open | open software L(?: V3(?: 0)?)?
pddl-1.0 | dedication | (?:odc )?public domain dedication and L
php-3.01 | php | php L(?: V3(?: 01)?)?
postgresql | postgresql | postgresql L
psf-2.0 | python | python (?:software foundation )?L(?: V2(?: 0)?)?
qpl-1.0 | public | q public L(?: V1(?: 0)?)?
rpl-1.5 | reciprocal | reciprocal public L(?: V?1 5)?
ruby | ruby | ruby L
sgi-b-2.0 | sgi | sgi free software L b(?: V2(?: 0)?)?
sleepycat | sleepycat | sleepycat L
sspl-1.0 | server | server side public L(?: V1(?: 0)?)?
tcl | tcl | tcl tk L
unicode-3.0 | unicode | unicode L(?: V3)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | permissive | universal permissive L(?: V1(?: 0)?)?
vim | vim | vim L
w3c | w3c | w3c (?:software )?(?:notice and )?L
wtfpl | what | do what the f\\w* you want to public L
x11 | x11 | x11 L
zlib | zlib | zlib(?: libpng)? L
zpl-2.1 | zope | zope public L(?: V2(?: 1)?)?
"""

#: Sentences of license texts and file headers, abbreviated names, and claims to rights.
NOTICES = """
agpl-3.0 | notice | affero | under the terms of the gnu affero general public L
apache-2.0 | notice | compliance | you may not use this file except in compliance with the L
bsd-2-clause | notice | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | notice | endorse | neither the names? of (?:\\S+ ){1,20}may be used to endorse or promote products
bsd-4-clause | notice | advertising | all advertising materials mentioning features or use of this software must display
bsl-1.0 | notice | organization | permission is hereby granted free of charge to any person or organization obtaining a copy
cc0-1.0 | notice | waived | has waived all copyright and related or neighboring rights
gpl-2.0 | notice | option | either version 2 of the L or at your option any later version
gpl-3.0 | notice | option | either version 3 of the L or at your option any later version
isc | notice | fee | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
lgpl-2.1 | notice | lesser | under the terms of the gnu lesser general public L
mit | notice | hereby | permission is hereby granted free of charge to any person obtaining a copy
mpl-2.0 | notice | mozilla | this source code form is subject to the terms of the mozilla public L
ofl-1.1 | notice | font | this font software is licensed under the sil open font L
unlicense | notice | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | notice | verbatim | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed
zlib | notice | altered | altered source versions must be plainly marked as such
agpl-3.0 | name | agpl | (?:gnu )?agpl(?: V3(?: 0)?)?
beerware | name | beerware | beerware(?: L)?
gpl-2.0 | name | gpl | (?:gnu )?gpl V2(?: 0)?
gpl-3.0 | name | gpl | (?:gnu )?gpl V3(?: 0)?
lgpl-2.1 | name | lgpl | (?:gnu )?lgpl(?: V2 1)?
lgpl-3.0 | name | lgpl | (?:gnu )?lgpl V3(?: 0)?
mit | name | expat | expat L
wtfpl | name | wtfpl | wtfpl
public-domain | grant | domain | (?:released|dedicated|placed|donated) (?:in|into|to) the public domain
reserved | claim | reproduced | no part of this \\S+ may be reproduced
reserved | claim | prohibited | unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:\\S+ ){0,12}prohibited
reserved | claim | confidential | (?:proprietary and confidential|confidential and proprietary)
copyright | claim | copyright | copyright (?:c |© )?(?:19|20)\\d\\d
"""

#: Creative Commons licenses are named by their terms and version.
CC_TERMS = {
    "by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in text.strip().splitlines()]


def _spaced(identifier: str) -> str:
    return re.sub(r"[.-]", " ", identifier)


def _identified(identifier: str) -> list[Rule]:
    """A license's identifier in a file header tag or in the address of its text."""
    words = _spaced(identifier)
    return [Rule(identifier, "tag", f"spdx L identifier {words}(?: only| or later)?", ("spdx",)),
            Rule(identifier, "link", f"(?:opensource|spdx) org L?s? ?{words}", ("org",))]


def _creative_commons() -> list[Rule]:
    rules = [*_identified("cc0-1.0"), Rule("cc0-1.0", "name", "cc0(?: V?1 0)?|creative commons zero", ())]
    for terms, name in CC_TERMS.items():
        for version in ("", *CC_VERSIONS):
            end = f" V{_spaced(version)}" if version else ""
            label = f"cc-{terms}-{version}".rstrip("-")
            rules += [
                Rule(label, "link", f"creativecommons org licenses {_spaced(terms)}{end.replace('V', '')}", ("creativecommons",)),
                Rule(label, "name", f"creative commons {name}(?: L| international| public)*{end}", ("creative",)),
                Rule(label, "name", f"cc {_spaced(terms)}{end}", ("cc", *terms.split("-")))]
            if version:
                rules += _identified(label)
    return rules


def all_rules() -> list[Rule]:
    """Every rule. Of rules that match the same words, the earlier one counts."""
    rules = [Rule(label, "phrase", words, tuple(words.split())) for words, label in PHRASES.items()]
    rules += [Rule(label, kind, pattern, (needs,)) for label, kind, needs, pattern in _table(NOTICES)]
    for identifier, needs, name in _table(LICENSES):
        under = f"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{name})"
        rules += [*_identified(identifier), Rule(identifier, "grant", under, ("under",)), Rule(identifier, "name", name, (needs,))]
    return rules + _creative_commons()
