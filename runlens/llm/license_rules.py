"""Signature rules for the license scanner, grouped by kind in descending priority.

Each line has a label and a regular expression; an indented line continues the previous one. An
expression is matched on whole words of normalized text: lowercase, no punctuation, single spaces.
Its keyword is enclosed in backticks and must be a literal substring of every match, so that the
prefilter has no false negatives. Three shorthands are expanded:

``{L}``  "licence" or "license"
``{V}``  the space, "v" or "version" before a version number
``{~}``  a gap of up to eight words
"""

from __future__ import annotations

import re
from typing import NamedTuple

PHRASE = "phrase"

_SHORTHANDS = {
    "{L}": "licen[cs]e",
    "{V}": "(?: ?v ?| ver | version | )",
    "{~}": "(?: [^ ]+){0,8}?",
}


class LicenseRule(NamedTuple):
    """A license signature. ``pattern`` is evaluated only on texts that contain ``keyword``."""

    label: str
    kind: str
    priority: int
    confidence: float
    keyword: str
    pattern: str


def parse_rules(
    kind: str, priority: int, confidence: float, rule_table: str
) -> list[LicenseRule]:
    """Parse rules of one kind from the format described in the module docstring."""
    rules = []
    for line in re.sub(r"\n +", " ", rule_table).strip().splitlines():
        label, raw_pattern = line.split(maxsplit=1)
        prefix, keyword, suffix = raw_pattern.split("`")
        top_level = f"{prefix}`{suffix}"
        while (collapsed := re.sub(r"\([^()]*\)", "_", top_level)) != top_level:
            top_level = collapsed
        is_keyword_required = "|" not in top_level and re.search(
            r"`(?![?*]|\{[\d,])", top_level
        )
        if not (is_keyword_required and re.fullmatch(r"[\w ©]+", keyword)):
            raise ValueError(f"not every match would contain the keyword: {line}")
        pattern = prefix + keyword + suffix
        for shorthand, expansion in _SHORTHANDS.items():
            pattern = pattern.replace(shorthand, expansion)
        prefilter_keyword = keyword if prefix else f" {keyword}"
        rules.append(
            LicenseRule(label, kind, priority, confidence, prefilter_keyword, pattern)
        )
    return rules


# Machine-readable SPDX tags.
_TAG_RULES = """
0bsd              `spdx license identifier` 0bsd
agpl-3.0          `spdx license identifier` agpl 3 0( only| or later)?
apache-1.1        `spdx license identifier` apache 1 1
apache-2.0        `spdx license identifier` apache 2 0
artistic-2.0      `spdx license identifier` artistic 2 0
bsd-2-clause      `spdx license identifier` bsd 2 clause
bsd-3-clause      `spdx license identifier` bsd 3 clause
bsd-4-clause      `spdx license identifier` bsd 4 clause
bsl-1.0           `spdx license identifier` bsl 1 0
busl-1.1          `spdx license identifier` busl 1 1
cc0-1.0           `spdx license identifier` cc0 1 0
epl-1.0           `spdx license identifier` epl 1 0
epl-2.0           `spdx license identifier` epl 2 0
eupl-1.2          `spdx license identifier` eupl 1 2
gpl-2.0           `spdx license identifier` gpl 2 0( only| or later)?
gpl-3.0           `spdx license identifier` gpl 3 0( only| or later)?
isc               `spdx license identifier` isc
lgpl-2.1          `spdx license identifier` lgpl 2 1( only| or later)?
lgpl-3.0          `spdx license identifier` lgpl 3 0( only| or later)?
mit               `spdx license identifier` mit
mit-0             `spdx license identifier` mit 0
mpl-2.0           `spdx license identifier` mpl 2 0
unlicense         `spdx license identifier` unlicense
zlib              `spdx license identifier` zlib
"""

# Wording from the body of a license.
_WORDING_RULES = """
afl-3.0           `this academic free` {L}{~} applies to any original work of authorship
agpl              `specifically designed to ensure cooperation` with the community in the case of
                  network server software
apache-2.0        `licensed to the apache software foundation`( asf)? under one or more contributor
apache-2.0        `terms and conditions for use reproduction` and distribution
apache-1.1        `includes software developed by the apache` (software foundation|group)
artistic          `copyright holder maintains some semblance` of artistic control
beerware          `you can buy me a beer` in return
bsd               `redistribution and use in source and binary forms` with or without modification
bsd-3-clause      `neither the name` of{~} nor the names of (its|their) contributors may be used to
                  endorse
bsd-4-clause      `all advertising materials mentioning` features or use of this software
bsl-1.0           `to any person or organization obtaining` a copy of the software and accompanying
busl-1.1          `the licensor hereby grants you the right to copy`{~} and make non production use
cc0-1.0           `has waived all copyright` and related or neighbou?ring rights
cc0-1.0           `dedicated all copyright` and related and neighbou?ring rights
commons-clause    `does not grant to you the right to sell` the software
elastic-2.0       `may not provide the software to third parties` as a hosted or managed service
epl               `the accompanying program is provided` under the terms of this eclipse public {L}
fsfap             `copying and distribution of this file` with or without modification are permitted
                  in any medium
gfdl              with no `invariant sections` (with )?no front cover texts
gpl               `licenses for most software`( and other practical works)? are designed to take
                  away your freedom
hpnd              `permission to use copy modify` (and )?distribute (and sell )?this software and
                  its documentation
isc               `permission to use copy modify` and( or)? distribute this software for any purpose
                  with or without fee
json              `shall be used for good not evil`
mit               `permission is hereby granted free of charge` to any person obtaining a copy of
                  this software
mit               `above copyright notice and this permission notice`{~} shall be included in all
                  copies or substantial portions
mpl-2.0           `if a copy of the mpl` was not distributed with this file
ofl-1.1           `to any person obtaining a copy of the font` software
openssl           `developed by the openssl project` for use in the openssl toolkit
postgresql        `without fee and without a written agreement` is hereby granted
psf-2.0           `agreement is between the python software` foundation
sqlite-blessing   `in place of a legal notice` here is a blessing
sspl-1.0          `make the service source code available` via network download
unlicense         `free and unencumbered software` released into the public domain
x11               `name of the x consortium` shall not be used in advertising
zlib              `origin of this software must not be misrepresented`
"""

# URLs where licenses are published.
_URL_RULES = r"""
agpl-3.0          `gnu org licenses` agpl( 3 0)?
apache-1.1        `apache org licenses` license 1 1
apache-2.0        `apache org licenses` license 2 0
artistic-2.0      `opensource org license`s? artistic( license)? 2 0
blueoak-1.0.0     `blueoakcouncil org license` 1 0 0
bsd-2-clause      `opensource org license`s? bsd 2 clause
bsd-3-clause      `opensource org license`s? bsd 3 clause
bsl-1.0           `boost org license` 1 0
cc-by             `creativecommons org licenses` by( \d \d)?
cc-by-nc          `creativecommons org licenses` by nc( \d \d)?
cc-by-nc-nd       `creativecommons org licenses` by (nc nd|nd nc)( \d \d)?
cc-by-nc-sa       `creativecommons org licenses` by nc sa( \d \d)?
cc-by-nd          `creativecommons org licenses` by nd( \d \d)?
cc-by-sa          `creativecommons org licenses` by sa( \d \d)?
cc0-1.0           `creativecommons org publicdomain` zero( 1 0)?
epl-1.0           `eclipse org legal` epl v10
epl-2.0           `eclipse org legal` epl (2 0|v20)
gfdl              `gnu org` (licenses|copyleft) fdl
gpl               `gnu org` (licenses|copyleft) gpl
gpl-2.0           `gnu org licenses` (old licenses )?gpl 2 0
gpl-3.0           `gnu org licenses` gpl 3 0
isc               `opensource org license`s? isc
lgpl-2.1          `gnu org licenses` (old licenses )?lgpl 2 1
lgpl-3.0          `gnu org licenses` lgpl( 3 0)?
lppl              `latex project org lppl`
mit               `opensource org license`s? mit
mit               `choosealicense com licenses` mit
mpl-2.0           `mozilla org` (en us )?mpl 2 0
odbl-1.0          `opendatacommons org licenses` odbl
odc-by-1.0        `opendatacommons org licenses` by
ofl-1.1           `scripts sil org ofl`
ogl-uk            `nationalarchives gov uk doc` open government licence
pddl-1.0          `opendatacommons org licenses` pddl
public-domain     `creativecommons org publicdomain` mark( 1 0)?
unlicense         `unlicense org`
wtfpl             `wtfpl net`
"""

# License names. A match with a version or variant contains the bare name, so it takes precedence.
_NAME_RULES = r"""
0bsd              `zero clause bsd`( {L})?
0bsd              `bsd zero clause`( {L})?
afl               `academic free` {L}
afl-2.1           `academic free` {L}( afl)?{V}2 1
afl-3.0           `academic free` {L}( afl)?{V}3( 0)?
agpl              (gnu )?`affero` (general public {L}|gpl)
agpl-1.0          `affero general public` {L}{V}1( 0)?
agpl-3.0          (gnu )?`affero` (general public {L}|gpl)( agpl)?{V}3( 0)?
agpl-3.0          (gnu )?`affero general public` {L} as published by{~} version 3
agpl-3.0          (gnu )?`agpl`({V})?3( 0)?
apache            `apache` (software )?{L}
apache-1.0        `apache` (software )?{L}{V}1 0
apache-1.1        `apache` (software )?{L}{V}1 1
apache-2.0        `apache` (software )?({L}|lizenz){V}2( 0)?
apache-2.0        `apache`({V})?2( 0)? ({L}d?|lizenz)
apache-2.0        ({L}|licencia) `apache`{V}2( 0)?
apsl              `apple public source` {L}({V}\d \d)?
artistic          (perl|the terms of the|under the) `artistic licen`[cs]e
artistic-1.0      ((perl|the terms of the|under the) )?`artistic licen`[cs]e{V}1( 0)?
artistic-2.0      ((perl|the terms of the|under the) )?`artistic licen`[cs]e{V}2( 0)?
beerware          `beer` ?ware {L}
bittorrent        `bittorrent open source` {L}
blueoak-1.0.0     `blue oak model` {L}
bsd               `bsd` ((style|like) )?({L}d?|lizenz)
bsd-2-clause      `bsd` (2|two) clause( simplified)?( {L})?
bsd-2-clause      (2|two) `clause bsd`( {L})?
bsd-2-clause      (simplified |free)`bsd licen`[cs]e
bsd-3-clause      `bsd` (3|three) clause( new or revised)?( {L})?
bsd-3-clause      (3|three) `clause bsd`( {L})?
bsd-3-clause      (new|modified|revised) `bsd licen`[cs]e
bsd-3-clause-clear `clear bsd` {L}
bsd-4-clause      `bsd` (4|four) clause( {L})?
bsd-4-clause      (original|old|4 clause|four clause) `bsd licen`[cs]e
bsl-1.0           `boost software` {L}({V}1 0)?
busl-1.1          `business source` {L}({V}1 1)?
c-uda-1.0         `computational use of data` agreement
cal-1.0           `cryptographic autonomy` {L}
cc                `creative commons` ({L}d?|lizenz)
cc                ({L}|licencia) `creative commons`(?! attribution| atribuci| reconocimiento| by )
cc-by             `cc by`{V}[1-4] [05]
cc-by             `creative commons` (attribution|by|namensnennung|atribución|reconocimiento)
cc-by-nc          `cc by nc`({V}[1-4] [05])?
cc-by-nc          (creative commons )?`attribution non` ?commercial
cc-by-nc          (creative commons )?`namensnennung nicht` ?kommerziell
cc-by-nc          (creative commons )?`attribution pas d`[ ’]utilisation commerciale
cc-by-nc          (creative commons )?(atribución|reconocimiento) no ?`comercial`
cc-by-nc-nd       (cc|creative commons) `by nc nd`({V}[1-4] [05])?
cc-by-nc-nd       (creative commons )?`attribution non` ?commercial no ?deriv(s|atives?)( works)?
cc-by-nc-nd       (creative commons )?`namensnennung nicht` ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-sa       (cc|creative commons) `by nc sa`({V}[1-4] [05])?
cc-by-nc-sa       (creative commons )?`attribution non` ?commercial share ?alike
cc-by-nc-sa       (creative commons )?(atribución|reconocimiento) no ?`comercial compartir` ?igual
cc-by-nc          `creative commons by nc`
cc-by-nd          (cc|creative commons) `by nd`({V}[1-4] [05])?
cc-by-nd          (creative commons )?`attribution no` ?deriv(s|atives?)( works)?
cc-by-nd          (creative commons )?`attribution pas de modification`
cc-by-sa          (cc|creative commons) `by sa`({V}[1-4] [05])?
cc-by-sa          (creative commons )?`attribution share` ?alike
cc-by-sa          (creative commons )?`namensnennung weitergabe` unter gleichen bedingungen
cc-by-sa          (creative commons )?`attribution partage` dans les mêmes conditions
cc-by-sa          (creative commons )?(atribución|reconocimiento) `compartir` ?igual
cc0-1.0           `cc0`( 1 0)?( universal)?( public domain dedication)?
cc0-1.0           `creative commons zero`({V}1 0)?
cddl              `common development and distribution` {L}
cddl-1.0          `common development and distribution` {L}( cddl)?{V}1 0
cddl-1.1          `common development and distribution` {L}( cddl)?{V}1 1
cddl-1.0          `cddl`{V}1 0
cddl-1.1          `cddl`{V}1 1
cdla-permissive   `community data` {L} agreement permissive
cdla-sharing      `community data` {L} agreement sharing
cecill            `cecill`( free software)?( {L}|{V}[12]( \d)?)
cecill-b          `cecill b`( {L})?
cecill-c          `cecill c`( {L})?
cern-ohl          `cern o`(pen hardware {L}|hl)
commons-clause    `commons clause`( {L} condition| restriction)
cpal-1.0          `common public attribution` {L}
cpl-1.0           `common public licen`[cs]e({V}1 0)?
cpol              `code project open` {L}
dl-de             `datenlizenz deutschland`
ecl               `educational community` {L}({V}[12] 0)?
edl-1.0           `eclipse distribution` {L}
efl               `eiffel forum` {L}
elastic-2.0       `elastic licen`[cs]e({V}2( 0)?)?
epl               `eclipse public` {L}
epl-1.0           `eclipse public` {L}( epl)?{V}1( 0)?
epl-2.0           `eclipse public` {L}( epl)?{V}2( 0)?
epl-2.0           `epl`{V}2 0
erlpl-1.1         `erlang public` {L}
etalab            `licence ouverte`( open licence| etalab|{V}[12] 0)
eupl              `european union public` {L}
eupl-1.1          (european union public {L} )?`eupl`{V}1 1
eupl-1.2          (european union public {L} )?`eupl`{V}1 2
eupl-1.2          `european union public` {L}{V}1 2
fal               `free art` {L}
fal               `licence art libre`
fsl               `functional source` {L}
ftl               `freetype` (project )?{L}
gfdl              `gnu f`(ree documentation {L}|dl)
gfdl              `gnu lizenz für freie` dokumentation
gfdl-1.2          `gnu free documentation` {L}{V}1 2
gfdl-1.3          `gnu free documentation` {L}{V}1 3
gpl               `gnu` ((general )?public {L}|gpl)
gpl               under (the )?(terms of the )?`gpl`(?!{V}\d)
gpl               `licence publique générale` gnu
gpl               `licencia pública general` (de )?gnu
gpl-1.0           (gnu )?`general public licen`[cs]e( gpl)?{V}1( 0)?
gpl-2.0           (gnu )?`general public licen`[cs]e( gpl)?{V}2( 0)?
gpl-2.0           `gnu general public` {L} as published by{~} version 2
gpl-2.0           `version 2 of the gnu` general public {L}
gpl-2.0           (gnu )?`gpl`({V})?2( 0)?
gpl-3.0           (gnu )?`general public licen`[cs]e( gpl)?{V}3( 0)?
gpl-3.0           `gnu general public` {L} as published by{~} version 3
gpl-3.0           `version 3 of the gnu` general public {L}
gpl-3.0           (gnu )?`gpl`({V})?3( 0)?
hippocratic       `hippocratic licen`[cs]e
hpnd              `historical permission notice` and disclaimer
icu               `icu licen`[cs]e
ipa               `ipa font` {L}
ipl-1.0           `ibm public` {L}
isc               `isc licen`[cs]ed?
lgpl              (gnu )?(lesser|library) (gnu )?`general public licen`[cs]e
lgpl              `gnu l`(esser )?gpl
lgpl-2.0          (gnu )?`library general public` {L}( as published by{~})?{V}2( 0)?
lgpl-2.1          (gnu )?`lesser general public` {L}( lgpl)?{V}2 1
lgpl-2.1          (gnu )?`lesser general public` {L} as published by{~} version 2 1
lgpl-2.1          (gnu )?`lgpl`({V})?2 1
lgpl-3.0          (gnu )?`lesser general public` {L}( lgpl)?{V}3( 0)?
lgpl-3.0          (gnu )?`lesser general public` {L} as published by{~} version 3
lgpl-3.0          (gnu )?`lgpl`({V})?3( 0)?
libpng            `libpng licen`[cs]e
lpl               `lucent public` {L}
lppl              `latex project public` {L}
miros             `miros licen`[cs]e
mit               `mit licen`[cs]ed?
mit               `mit style` {L}
mit               ({L}|licencia) `mit`
mit               `unter der mit lizenz`
mit               `expat licen`[cs]e
mit-0             `mit no attribution`( {L})?
mpl               `mozilla public` {L}
mpl-1.0           `mozilla public` {L}( mpl)?{V}1 0
mpl-1.1           `mozilla public` {L}( mpl)?{V}1 1
mpl-2.0           `mozilla public` {L}( mpl)?{V}2( 0)?
mpl-2.0           `mpl`{V}2 0
ms-pl             `microsoft public` {L}( ms pl)?
ms-rl             `microsoft reciprocal` {L}( ms rl)?
mulanpsl          `mulan` (permissive software {L}|psl)({V}[12])?
nasa-1.3          `nasa open source` agreement
ncsa              (university of illinois )?`ncsa open source` {L}
nlod              `norwegian licen`[cs]e for open government data
npl               `netscape public` {L}
odbl-1.0          (open data commons )?`open database licen`[cs]e( odbl)?
odbl-1.0          `odbl`({V}1 0)?
odc-by-1.0        `open data commons attribution`( {L})?
odc-by-1.0        `odc by`({V}1 0| {L})
ofl-1.1           (sil )?`open font licen`[cs]e({V}1 1)?
ogl-canada        `open government licence canada`
ogl-uk            `open government licen`[cs]e({V}[123]( 0)?)?
oldap             `openldap public` {L}
openrail          (creativeml |bigscience )?`open` ?rail( m)? {L}
openssl           `openssl licen`[cs]e
opl               `open publication` {L}
osl               `open software licen`[cs]e({V}[123] [01])?
pddl-1.0          `public domain dedication and` {L}
php               `php licen`[cs]e({V}3 01?)?
polyform-nc       `polyform noncommercial`( {L})?
polyform-shield   `polyform shield`( {L})?
postgresql        `postgresql licen`[cs]e
psf-2.0           `python software foundation` {L}
psf-2.0           `psf licen`[cs]e
qpl-1.0           `q public licen`[cs]e
rpl               `reciprocal public` {L}
ruby              `ruby licen`[cs]e
sissl             `sun industry standards` source {L}
sleepycat         `sleepycat` (public )?{L}
spl-1.0           `sun public licen`[cs]e
sspl-1.0          `server side public` {L}
unicode           `unicode` (inc )?{L}( agreement|{V}3)
unlicense         `the unlicense`
upl-1.0           `universal permissive` {L}
vim               `vim licen`[cs]e
w3c               `w3c` (software|document|software and document)( notice and)? {L}
watcom-1.0        `open watcom public` {L}
wtfpl             `wtfpl`
wxwindows         `wxwindows library` {L}
x11               (mit )?`x11 licen`[cs]e
zlib              `zlib` (libpng )?{L}d?
zpl               `zope public` {L}
"""

# Statements that reserve or waive rights without naming a license.
_STATEMENT_RULES = r"""
copyright         `copyright` ((c|©) )?(19|20)\d\d( (19|20)\d\d)?
copyright         `©` ?(19|20)\d\d
no-ai-training    may not be used (for|to) `train`(ing)?( of)?( any)? (ai|artificial
                  intelligence|machine learning|language models?)
no-ai-training    (rights|including those) for `text and data mining`
non-commercial    for (personal (and )?)?non ?`commercial` (use|purposes) only
non-commercial    `not for commercial` (use|purposes|distribution)
non-commercial    `commercial use is` (strictly )?(prohibited|forbidden|not (permitted|allowed))
proprietary       `proprietary and confidential`
proprietary       `confidential and proprietary`
proprietary       `end user licen`[cs]e agreement
proprietary       `unauthori`[sz]ed (copying|reproduction|distribution){~} prohibited
public-domain     (released|placed|dedicated) (in|into|to) the `public domain`
public-domain     this (work|file|code|software|text) is in the `public domain`
public-domain     `no rights reserved`
public-domain     `no known copyright` restrictions
public-domain     dieses werk ist `gemeinfrei`
public-domain     (placée?|est) dans le `domaine public`
public-domain     (obra de|es de|en el) `dominio público`
reserved          `alle rechte vorbehalten`
reserved          `tous droits` r[ée]serv[ée]s
reserved          `todos los derechos` (están )?reservados
reserved          `todos os direitos` reservados
reserved          `tutti i diritti` (sono )?riservati
reserved          `alle rechten voorbehouden`
reserved          `no part of this` (publication|book|work|document) may be reproduced
reserved          `may not be reproduced`{~} without{~} (permission|consent)
"""

# Generic phrases, which are suppressed by any overlapping match of higher priority.
_PHRASE_RULES = """
cc-by             `cc by`
gpl               `general public license`
reserved          `all rights reserved`
"""

RULES = (
    *parse_rules("tag", 60, 1.0, _TAG_RULES),
    *parse_rules("wording", 50, 0.95, _WORDING_RULES),
    *parse_rules("address", 40, 0.9, _URL_RULES),
    *parse_rules("name", 30, 0.85, _NAME_RULES),
    *parse_rules("statement", 20, 0.7, _STATEMENT_RULES),
    *parse_rules(PHRASE, 10, 0.6, _PHRASE_RULES),
)
