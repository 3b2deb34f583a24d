"""Signatures of software and content licences, as patterns over lower-case words.

One line for each licence: label | keyword | SPDX-style identifier | name.
The last two are regular expressions over words that are separated by single
spaces, as punctuation and line ends are; the keyword is a text that every
match of the name holds.
"""

from __future__ import annotations

import re
from typing import NamedTuple

LICENSES = r"""
mit | mit | mit | mit licen[sc]e
mit-0 | mit | mit 0 | mit no attribution(?: licen[sc]e)?
x11 | x11 | x11 | x11 licen[sc]e
apache-1 | apache | apache 1 [01] | apache (?:software )?licen[sc]e (?:version |v)?1 [01]
apache-2 | apache | apache 2 0 | apache(?: software)? licen[sc]e (?:version |v)?2(?: 0)?
bsd-0 | bsd | 0bsd | (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd-2 | bsd | bsd 2 clause | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?
bsd-3 | bsd | bsd 3 clause | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?
bsd-4 | bsd | bsd 4 clause | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[sc]e)?
isc | isc | isc | isc licen[sc]e
gpl-1 | gnu | gpl 1 0(?: only| or later)? | gnu general public licen[sc]e (?:version |v)1(?: 0)?
gpl-2 | gnu | gpl 2 0(?: only| or later)? | gnu general public licen[sc]e (?:version |v)2(?: 0)?
gpl-3 | gnu | gpl 3 0(?: only| or later)? | gnu general public licen[sc]e (?:version |v)3(?: 0)?
lgpl-2 | gnu | lgpl 2 0(?: only| or later)? | gnu library general public licen[sc]e (?:version |v)2(?: 0)?
lgpl-2.1 | gnu | lgpl 2 1(?: only| or later)? | gnu lesser general public licen[sc]e (?:version |v)2 1
lgpl-3 | gnu | lgpl 3 0(?: only| or later)? | gnu lesser general public licen[sc]e (?:version |v)3(?: 0)?
agpl-3 | gnu | agpl 3 0(?: only| or later)? | gnu affero general public licen[sc]e (?:version |v)3(?: 0)?
gfdl | gnu | gfdl 1 [123](?: only| or later)? | gnu free documentation licen[sc]e
mpl-1.1 | mozilla | mpl 1 1 | mozilla public licen[sc]e (?:version |v)?1 1
mpl-2 | mozilla | mpl 2 0 | mozilla public licen[sc]e (?:version |v)?2(?: 0)?
epl-1 | eclipse | epl 1 0 | eclipse public licen[sc]e (?:version |v)?1(?: 0)?
epl-2 | eclipse | epl 2 0 | eclipse public licen[sc]e (?:version |v)?2(?: 0)?
cddl | common development | cddl 1 [01] | common development and distribution licen[sc]e
cpl | common | cpl 1 0 | common public licen[sc]e
eupl | european | eupl 1 [12] | european union public licen[sc]e
artistic | artistic | artistic [12] 0 | (?:perl )?artistic licen[sc]e(?: 2 0)?
boost | boost | bsl 1 0 | boost software licen[sc]e
busl | business | busl 1 1 | business source licen[sc]e
zlib | zlib | zlib | zlib(?: libpng)? licen[sc]e
unlicense | unlicense | unlicense | the unlicense
wtfpl | fuck | wtfpl | do what the fuck you want to public licen[sc]e
python | python | psf 2 0 | python software foundation licen[sc]e
php | php | php 3 0[01]? | php licen[sc]e
ruby | ruby | ruby | ruby licen[sc]e
postgresql | postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl | openssl licen[sc]e
ncsa | illinois | ncsa | university of illinois(?: ncsa)? open source licen[sc]e
ms-pl | microsoft | ms pl | microsoft public licen[sc]e
ms-rl | microsoft | ms rl | microsoft reciprocal licen[sc]e
ofl | font | ofl 1 [01] | sil open font licen[sc]e
odbl | database | odbl 1 0 | open (?:data commons open )?database licen[sc]e
pddl | dedication | pddl 1 0 | public domain dedication and licen[sc]e
cc0 | creative | cc0 | creative commons zero(?: 1 0)?(?: universal)?
cc-by | creative | cc by(?: [1234] [05])? | creative commons attribution(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?
cc-by-sa | creative | cc by sa(?: [1234] [05])? | creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?
cc-by-nd | creative | cc by nd(?: [1234] [05])? | creative commons attribution no ?deriv(?:ative)?s?(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?
cc-by-nc | creative | cc by nc(?: [1234] [05])? | creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?
cc-by-nc-sa | creative | cc by nc sa(?: [1234] [05])? | creative commons attribution non ?commercial share ?alike(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?
cc-by-nc-nd | creative | cc by nc nd(?: [1234] [05])? | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1234] [05])?(?: international| unported| generic)?(?: licen[sc]e)?
public-domain | public domain | public domain | (?:dedicated to|released into|placed in|in) the public domain
all-rights-reserved | reserved | all rights reserved | all rights (?:are )?reserved
"""

# Sentences, short forms and addresses that belong to one licence: label | keyword | pattern.
# "bsd" is the text that all BSD licences share.
NOTICES = r"""
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
boost | permission is hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
isc | permission to use | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
bsd-0 | permission to use | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | promote products | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4 | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
zlib | altered source | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl-2 | gnu general | gnu general public licen[sc]e as published by the free software foundation(?: either)? version 2
gpl-3 | gnu general | gnu general public licen[sc]e as published by the free software foundation(?: either)? version 3
lgpl-2 | gnu library | gnu library general public licen[sc]e as published by the free software foundation(?: either)? version 2
lgpl-2.1 | gnu lesser | gnu lesser general public licen[sc]e as published by the free software foundation(?: either)? version 2 1
lgpl-3 | gnu lesser | gnu lesser general public licen[sc]e as published by the free software foundation(?: either)? version 3
agpl-3 | gnu affero | gnu affero general public licen[sc]e as published by the free software foundation(?: either)? version 3
mpl-2 | mozilla public | subject to the terms of the mozilla public licen[sc]e v 2 0
mpl-1.1 | mozilla public | subject to the mozilla public licen[sc]e version 1 1
epl-1 | eclipse public | under the terms of the eclipse public licen[sc]e v ?1 0
epl-2 | eclipse public | under the terms of the eclipse public licen[sc]e v ?2 0
apache-2 | in compliance | you may not use this file except in compliance with the licen[sc]e you may obtain a copy of the licen[sc]e at(?: http| https)? www apache org licen[sc]es licen[sc]e 2 0
gpl-2 | gpl | gpl ?v ?2(?: 0)?
gpl-3 | gpl | gpl ?v ?3(?: 0)?
lgpl-2.1 | lgpl | lgpl ?v ?2 1
lgpl-3 | lgpl | lgpl ?v ?3(?: 0)?
agpl-3 | agpl | agpl ?v ?3(?: 0)?
mpl-2 | mpl | mpl ?v ?2(?: 0)?
apache-2 | apache org | apache org licen[sc]es licen[sc]e 2 0
mit | opensource org | opensource org licen[sc]es? mit
bsd-2 | opensource org | opensource org licen[sc]es? bsd 2 clause
bsd-3 | opensource org | opensource org licen[sc]es? bsd 3 clause
mpl-2 | mozilla org | mozilla org mpl 2 0
gpl-3 | gnu org | gnu org licen[sc]es gpl 3 0
gpl-2 | gnu org | gnu org licen[sc]es(?: old licenses)? gpl 2 0
lgpl-3 | gnu org | gnu org licen[sc]es lgpl 3 0
agpl-3 | gnu org | gnu org licen[sc]es agpl 3 0
cc0 | creativecommons | creativecommons org publicdomain zero 1 0
cc-by | creativecommons | creativecommons org licen[sc]es by [1234] [05]
cc-by-sa | creativecommons | creativecommons org licen[sc]es by sa [1234] [05]
cc-by-nd | creativecommons | creativecommons org licen[sc]es by nd [1234] [05]
cc-by-nc | creativecommons | creativecommons org licen[sc]es by nc [1234] [05]
cc-by-nc-sa | creativecommons | creativecommons org licen[sc]es by nc sa [1234] [05]
cc-by-nc-nd | creativecommons | creativecommons org licen[sc]es by nc nd [1234] [05]
"""

# Base signatures: phrases that always count, whatever else is found.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# What may stand around a name. A detection is dropped where an equally or more trusted one covers it.
GRANT = (
    "(?:(?:re)?licen[sc]ed|released|distributed|redistributed|available|provided|published|offered|covered)"
    "(?: to you)? (?:under|by)(?: the| an?)?(?: terms(?: and conditions)? of(?: the)?)? "
)
TAG = "(?:spdx licen[sc]e identifier|licen[sc]e(?: is)?|licen[sc]e tag) "
TITLE = "(?:the |a copy of the |copy of the )?"


class Rule(NamedTuple):
    """One signature; a lower priority is trusted more, ``base`` marks the phrases that always count."""

    priority: int
    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool


def cells(line: str) -> list[str]:
    return [cell.strip() for cell in line.split(" | ")]


def rules() -> list[Rule]:
    """All signatures in the order of their priority: phrases, notices, grants, tags, then bare names and identifiers."""
    found = [Rule(0, label, phrase, phrase, 1.0, True) for label, phrase in PHRASES.items()]
    found += [Rule(1, *cells(line), 1.0, False) for line in NOTICES.strip().splitlines()]
    known = [cells(line) for line in LICENSES.strip().splitlines()]
    # The second of two licences to choose from, as in "MIT or Apache-2.0".
    choice = f"(?:{'|'.join(tag for _, _, tag, _ in known)})(?: licen[sc]e)? or(?: the)? "
    for label, keyword, tag, name in known:
        known_by = re.match("[a-z0-9 ]+", tag)[0]
        found += [
            Rule(1, label, keyword, GRANT + name, 1.0, False),
            Rule(1, label, known_by, f"{GRANT}{tag}(?: licen[sc]e)?", 1.0, False),
            Rule(2, label, known_by, TAG + tag, 0.9, False),
            Rule(3, label, keyword, TITLE + name, 0.7, False),
            Rule(3, label, known_by, choice + tag, 0.7, False),
            Rule(4, label, known_by, f"{tag} licen[sc]ed?", 0.5, False),
        ]
    return sorted(found, key=lambda rule: rule.priority)
