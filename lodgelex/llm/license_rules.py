"""Signature rules for license detection.

Regexes run on normalized text (lowercase, single-spaced, no punctuation): ``GPL-2.0+`` becomes
``gpl 2 0``. Each matches whole words, and only runs on texts that contain its keyword as a word.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of a match. A higher-priority match suppresses overlapping lower-priority ones."""

    HINT = 0
    KEY_PHRASE = 1
    FAMILY = 2
    VERSION = 3
    WORDING = 4
    DENIAL = 5


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.KEY_PHRASE: 0.6,
    Priority.FAMILY: 0.8,
    Priority.VERSION: 0.95,
    Priority.WORDING: 1.0,
    Priority.DENIAL: 1.0,
}


class Rule(NamedTuple):
    """A labeled regex that is only evaluated on texts containing ``keyword`` as a word."""

    label: str
    keyword: str
    regex: str
    priority: Priority


def _parse_rules(priority: Priority, table: str) -> list[Rule]:
    """Expand regex macros and parse each line of label, keyword and regex into a rule."""
    for macro, regex in _REGEX_MACROS.items():
        table = table.replace(macro, regex)
    return [
        Rule(*line.split(maxsplit=2), priority) for line in table.strip().splitlines()
    ]


_REGEX_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<later>": " (?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
    "<under>": "(?:licen[cs]ed|released|distributed|published|available) under",
}

_KEY_PHRASES = """
cc-by               cc              cc by
gpl                 general         general public license
reserved            reserved        all rights reserved
"""

_DENIALS = """
denied              not             not <under> (?:the |a |any )?(?:terms of the )?[^ ]+
denied              longer          no longer <under> (?:the |a )?(?:terms of the )?[^ ]+
denied              domain          not (?:in|part of) the public domain
denied              covered         not covered by (?:the |a |any )?(?:[^ ]+ ){1,4}<license>
"""

# Distinctive sentences that identify a license text or its standard notice.
_LICENSE_TEXTS = """
mit                 hereby          permission is hereby granted free of charge to any person obtaining a copy
mit                 substantial     shall be included in all copies or substantial portions of the software
isc                 hereby          distribute this software for any purpose with or without fee is hereby granted
bsd                 redistribution  redistribution and use in source and binary forms
bsd-3-clause        endorse         may (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause        advertising     all advertising materials mentioning features or use of this software
apache-2.0          compliance      you may not use this file except in compliance with the license
apache-2.0          asf             licensed to the apache software foundation asf under one or more
mpl-2.0             mpl             if a copy of the mpl was not distributed with this file
bsl-1.0             organization    granted free of charge to any person or organization obtaining a copy
zlib                misrepresented  the origin of this software must not be misrepresented
unlicense           unencumbered    free and unencumbered software released into the public domain
cc0-1.0             waived          has waived all copyright and related or neighbou?ring rights
gfdl                invariant       with no invariant sections no front cover texts
ofl                 font            this font software is licensed under the
beerware            beer            you can buy me a beer in return
json                evil            the software shall be used for good not evil
postgresql          agreement       for any purpose without fee and without a written agreement is hereby granted
fsfap               royalty         are permitted in any medium without royalty provided the copyright notice
fsful               unlimited       the free software foundation gives unlimited permission to copy
blessing            blessing        in place of a legal notice here is a blessing
ncsa                deal            to deal with the software without restriction
fair                instrument      usage of the works is permitted provided that this instrument is retained
"""

_VERSIONS = """
agpl-3.0-or-later   affero          affero general public <license> <fsf><v>3(?: 0)?<later>
agpl-3.0-or-later   agpl            agpl <v>3(?: 0)?<later>
agpl-3.0            affero          affero (?:general public <license>|gpl) <fsf><v>3(?: 0)?
agpl-3.0            agpl            agpl <v>3(?: 0)?
agpl-3.0            agplv3          agplv3
agpl-1.0            agpl            agpl <v>1(?: 0)?
lgpl-3.0-or-later   lesser          lesser general public <license> <fsf><v>3(?: 0)?<later>
lgpl-3.0-or-later   lgpl            lgpl <v>3(?: 0)?<later>
lgpl-3.0            lesser          lesser (?:general public <license>|gpl) <fsf><v>3(?: 0)?
lgpl-3.0            lgpl            lgpl <v>3(?: 0)?
lgpl-3.0            lgplv3          lgplv3
lgpl-2.1-or-later   lesser          lesser general public <license> <fsf><v>2 1<later>
lgpl-2.1-or-later   lgpl            lgpl <v>2 1<later>
lgpl-2.1            lesser          lesser (?:general public <license>|gpl) <fsf><v>2 1
lgpl-2.1            lgpl            lgpl <v>2 1
lgpl-2.1            lgplv2          lgplv2 1
lgpl-2.0-or-later   general         (?:library|lesser) general public <license> <fsf><v>2(?: 0)?<later>
lgpl-2.0            general         (?:library|lesser) general public <license> <fsf><v>2(?: 0)?
lgpl-2.0            lgpl            lgpl <v>2(?: 0)?
lgpl-2.0            lgplv2          lgplv2
gpl-3.0-or-later    general         general public <license> <fsf><v>3(?: 0)?<later>
gpl-3.0-or-later    gpl             gpl <v>3(?: 0)?<later>
gpl-3.0-or-later    gplv3           gplv3<later>
gpl-3.0             general         general public <license> <fsf><v>3(?: 0)?
gpl-3.0             general         version 3 of the gnu general public <license>
gpl-3.0             gpl             gpl <v>3(?: 0)?
gpl-3.0             gplv3           gplv3
gpl-3.0             gpl3            gpl3
gpl-2.0-or-later    general         general public <license> <fsf><v>2(?: 0)?<later>
gpl-2.0-or-later    gpl             gpl <v>2(?: 0)?<later>
gpl-2.0-or-later    gplv2           gplv2<later>
gpl-2.0             general         general public <license> <fsf><v>2(?: 0)?
gpl-2.0             general         version 2 of the gnu general public <license>
gpl-2.0             gpl             gpl <v>2(?: 0)?
gpl-2.0             gplv2           gplv2
gpl-2.0             gpl2            gpl2
gpl-1.0             general         general public <license> <fsf><v>1(?: 0)?
gpl-1.0             gpl             gpl <v>1(?: 0)?
gfdl-1.3            documentation   free documentation <license> <v>1 3
gfdl-1.3            gfdl            gfdl <v>1 3
gfdl-1.2            documentation   free documentation <license> <v>1 2
gfdl-1.2            gfdl            gfdl <v>1 2
gfdl-1.1            documentation   free documentation <license> <v>1 1
apache-2.0          apache          apache (?:software )?<license> <v>2(?: 0)?
apache-2.0          apache          apache (?:org licenses license )?<v>2 0(?! [0-9])
apache-1.1          apache          apache (?:software )?<license> <v>1 1
apache-1.0          apache          apache (?:software )?<license> <v>1 0
mpl-2.0             mozilla         mozilla (?:public <license>|org mpl) <v>2(?: 0)?
mpl-2.0             mpl             mpl <v>2 0
mpl-1.1             mozilla         mozilla public <license> <v>1 1
mpl-1.1             mpl             mpl <v>1 1
epl-2.0             eclipse         eclipse public <license> <v>2(?: 0)?
epl-2.0             epl             epl <v>2 0
epl-1.0             eclipse         eclipse public <license> <v>1(?: 0)?
epl-1.0             epl             epl (?:<v>1 0|v10)
eupl-1.2            eupl            eupl <v>1 2
eupl-1.2            european        european union public <license> <v>1 2
eupl-1.1            eupl            eupl <v>1 1
cddl-1.1            cddl            cddl <v>1 1
cddl-1.0            cddl            cddl <v>1 0
cpl-1.0             common          common public <license> <v>1 0
artistic-2.0        artistic        artistic (?:<license> )?<v>2 0
artistic-1.0        artistic        artistic (?:<license> )?<v>1 0
bsl-1.0             boost           boost software <license> <v>1 0
bsl-1.0             bsl             bsl 1 0
busl-1.1            business        business source <license> <v>1 1
busl-1.1            busl            busl 1 1
elastic-2.0         elastic         elastic <license> <v>2(?: 0)?
ofl-1.1             font            open font <license> <v>1 1
ofl-1.1             ofl             ofl <v>1 1
osl-3.0             osl             osl <v>3 0
afl-3.0             academic        academic free <license> <v>3 0
ecl-2.0             educational     educational community <license> <v>2 0
lppl-1.3            lppl            lppl <v>1 3[abc]?
cecill-2.1          cecill          cecill <v>2 1
cecill-b            cecill          cecill b
cecill-c            cecill          cecill c
bsd-4-clause        bsd             bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd
bsd-3-clause        bsd             bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause        bsd             (?:new|modified|revised) bsd <license>
bsd-2-clause        bsd             bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd
bsd-2-clause        freebsd         freebsd <license>
0bsd                0bsd            0bsd
0bsd                bsd             bsd zero clause|zero clause bsd
mit-0               mit             mit no attribution|(?:<license>|identifier) mit 0
cc0-1.0             cc0             cc0 (?:1 0|universal)
cc0-1.0             publicdomain    publicdomain zero 1 0
cc-pdm-1.0          publicdomain    publicdomain mark 1 0
cc-by-nc-sa-4.0     nc              (?:cc|licenses) by nc sa 4 0
cc-by-nc-sa-3.0     nc              (?:cc|licenses) by nc sa 3 0
cc-by-nc-sa-2.0     nc              (?:cc|licenses) by nc sa 2 0
cc-by-nc-nd-4.0     nc              (?:cc|licenses) by nc nd 4 0
cc-by-nc-nd-3.0     nc              (?:cc|licenses) by nc nd 3 0
cc-by-nc-nd-2.0     nc              (?:cc|licenses) by nc nd 2 0
cc-by-nc-4.0        nc              (?:cc|licenses) by nc 4 0
cc-by-nc-3.0        nc              (?:cc|licenses) by nc 3 0
cc-by-nc-2.0        nc              (?:cc|licenses) by nc 2 0
cc-by-nd-4.0        4               (?:cc|licenses) by nd 4 0
cc-by-nd-3.0        3               (?:cc|licenses) by nd 3 0
cc-by-nd-2.0        2               (?:cc|licenses) by nd 2 0
cc-by-sa-4.0        4               (?:cc|licenses) by sa 4 0
cc-by-sa-3.0        3               (?:cc|licenses) by sa 3 0
cc-by-sa-2.5        5               (?:cc|licenses) by sa 2 5
cc-by-sa-2.0        2               (?:cc|licenses) by sa 2 0
cc-by-4.0           4               (?:cc|licenses) by 4 0
cc-by-3.0           3               (?:cc|licenses) by 3 0
cc-by-2.5           5               (?:cc|licenses) by 2 5
cc-by-2.0           2               (?:cc|licenses) by 2 0
cc-by-nc-sa-4.0     attribution     attribution <nc> <sa> 4 0
cc-by-nc-sa-3.0     attribution     attribution <nc> <sa> 3 0
cc-by-nc-nd-4.0     attribution     attribution <nc> <nd> 4 0
cc-by-nc-nd-3.0     attribution     attribution <nc> <nd> 3 0
cc-by-nc-4.0        attribution     attribution <nc> 4 0
cc-by-nc-3.0        attribution     attribution <nc> 3 0
cc-by-nd-4.0        attribution     attribution <nd> 4 0
cc-by-nd-3.0        attribution     attribution <nd> 3 0
cc-by-sa-4.0        attribution     attribution <sa> (?:<license> )?4 0
cc-by-sa-3.0        attribution     attribution <sa> (?:<license> )?3 0
cc-by-4.0           attribution     commons attribution (?:<license> )?4 0
cc-by-3.0           attribution     commons attribution (?:<license> )?3 0
odbl-1.0            odbl            odbl <v>1 0
ogl-3.0             government      open government <license> <v>3(?: 0)?
cdla-permissive     cdla            cdla permissive
cdla-sharing        cdla            cdla sharing
etalab-2.0          ouverte         licence ouverte (?:open licence )?<v>2 0
dl-de-by-2.0        datenlizenz     datenlizenz deutschland namensnennung <v>2 0
dl-de-zero-2.0      datenlizenz     datenlizenz deutschland zero <v>2 0
"""

_FAMILIES = """
agpl                affero          (?:gnu )?affero (?:general public <license>|gpl)
agpl                agpl            (?:gnu )?agpl
lgpl                lesser          (?:gnu )?lesser (?:gnu )?(?:general public <license>|gpl)
lgpl                library         (?:gnu )?library general public <license>
lgpl                lgpl            (?:gnu )?lgpl
gpl                 gnu             gnu (?:general )?public <license>
gpl                 gpl             (?:gnu|under the|under|licenses) gpl|gpl licen[cs]ed?
gpl                 publique        licence publique générale
gpl                 pública         licencia pública general
gfdl                documentation   free documentation <license>
gfdl                gfdl            gfdl
apache              apache          apache (?:software )?licen[cs]ed?
mit                 mit             mit (?:x11 |expat |style )?licen[cs]ed?
mit                 mit             (?:<license>|licenses|identifier|<under>(?: the)?) mit
mit                 expat           expat <license>
x11                 x11             x11 <license>
bsd                 bsd             bsd (?:style |like )?licen[cs]ed?|(?:<license>|<under>(?: the| a)?) bsd
isc                 isc             isc <license>|(?:<license>|identifier) isc
mpl                 mozilla         mozilla public <license>
npl                 netscape        netscape public <license>
epl                 eclipse         eclipse public <license>
edl                 eclipse         eclipse distribution <license>
eupl                european        european union public <license>
eupl                eupl            eupl
cddl                development     common development and distribution <license>
cddl                cddl            cddl
cpl                 common          common public <license>
cpal                attribution     common public attribution <license>
ipl                 ibm             ibm public <license>
apsl                apple           apple public source <license>
ms-pl               microsoft       microsoft public <license>
ms-rl               microsoft       microsoft reciprocal <license>
artistic            artistic        artistic <license>
artistic            perl            under the same terms as perl(?: 5)? itself
bsl-1.0             boost           boost software <license>
zlib                zlib            zlib (?:libpng )?<license>|(?:<license>|identifier) zlib
openssl             openssl         openssl <license>
psf                 python          python software foundation <license>
php                 php             php <license>
ruby                ruby            ruby (?:s )?<license>
postgresql          postgresql      postgresql <license>
openldap            openldap        openldap public <license>
zpl                 zope            zope public <license>
vim                 vim             vim <license>
w3c                 w3c             w3c (?:software|document)(?: notice and| and document)? <license>
unicode             unicode         unicode (?:inc )?<license>
ncsa                ncsa            ncsa open source <license>
upl                 permissive      universal permissive <license>
osl                 software        open software <license>
afl                 academic        academic free <license>
ecl                 educational     educational community <license>
lppl                latex           latex project public <license>
ofl                 font            open font <license>
cecill              cecill          cecill
qpl                 q               q public <license>
sleepycat           sleepycat       sleepycat (?:public )?<license>
nosa                nasa            nasa open source agreement
mulan               mulan           mulan (?:psl|permissive software <license>)
blue-oak            oak             blue oak model <license>
unlicense           unlicense       unlicense
wtfpl               wtfpl           wtfpl
beerware            ware            beer ware <license>
sspl                server          server side public <license>
sspl                sspl            sspl
busl                business        business source <license>
elastic             elastic         elastic <license>
commons-clause      clause          commons clause
polyform            polyform        polyform (?:<nc>|small business|shield|strict|perimeter|free trial)
hippocratic         hippocratic     hippocratic <license>
openrail            openrail        openrail
openrail            responsible     responsible ai <license>
cc0-1.0             cc0             cc0
cc0-1.0             zero            (?:creative commons|cc) zero
cc-by-nc-sa         cc              cc by nc sa
cc-by-nc-nd         cc              cc by nc nd
cc-by-nc            cc              cc by nc
cc-by-nd            cc              cc by nd
cc-by-sa            cc              cc by sa
cc-by-nc-sa         attribution     (?:commons )?attribution <nc> <sa>
cc-by-nc-nd         attribution     (?:commons )?attribution <nc> <nd>
cc-by-nc            attribution     (?:commons )?attribution <nc>
cc-by-nd            attribution     (?:commons )?attribution <nd>
cc-by-sa            attribution     (?:commons )?attribution <sa>
cc-by               attribution     commons attribution
cc-by-sa            namensnennung   (?:commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung   (?:commons )?namensnennung nicht ?kommerziell
cc-by               namensnennung   commons namensnennung
cc-by-sa            partage         (?:commons )?attribution partage dans les mêmes conditions
cc-by-nc            commerciale     (?:commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa            atribución      (?:commons )?atribución compartir ?igual
cc-by-nc            atribución      (?:commons )?atribución no ?comercial
cc-by               atribución      commons atribución
odbl                database        open database <license>
odbl                odbl            odbl
odc-by              commons         open data commons attribution <license>
pddl                dedication      public domain dedication and <license>
cdla                community       community data <license> agreement
ogl                 government      open government <license>
opl                 publication     open publication <license>
free-art            art             free art <license>|licence art libre
public-domain       domain          (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain       gemeinfrei      gemeinfrei
public-domain       domaine         dans le domaine public
public-domain       dominio         (?:de|en el) dominio público
us-government       government      work of the (?:united states|u s|us) (?:federal )?government
crown-copyright     crown           crown copyright
reserved            vorbehalten     alle rechte vorbehalten
reserved            réservés        tous droits réservés
reserved            reservados      todos (?:los derechos|os direitos) reservados
reserved            riservati       tutti i diritti (?:sono )?riservati
reserved            voorbehouden    alle rechten voorbehouden
proprietary         proprietary     proprietary and confidential|confidential and proprietary
proprietary         agreement       end user <license> agreement
no-redistribution   reproduced      no part of this [^ ]+ may be reproduced
no-redistribution   redistributed   may not be (?:[^ ]+ ){0,5}redistributed
no-redistribution   prohibited      unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}prohibited
no-ai-training      train           (?:may|must|shall) not be used to train (?:ai|artificial|machine|language)
no-ai-training      mining          (?:including those|reserved) for text and data mining
"""

_HINTS = """
copyright           copyright       copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright           ©               © (?:19|20)[0-9]{2}
copyright           copyright       protected by (?:[^ ]+ )?copyright
copyright           geschützt       urheberrechtlich geschützt
creative-commons    creative        creative commons
creative-commons    creativecommons creativecommons org (?:licenses|publicdomain)
unnamed-license     under           (?:licen[cs]ed|distributed) under (?:the |an? )?(?:terms of the )?(?:gnu |creative )?[^ ]+
unnamed-license     spdx            spdx license identifier [^ ]+
dual-license        dual            dual licen[cs]ed?
copyleft            copyleft        copyleft
non-commercial      only            for (?:personal (?:and |or )?)?<nc> (?:use|purposes) only
research-only       research        for (?:academic )?research (?:use|purposes) only
no-warranty         warranty        without (?:any warranty|warranty of any kind)
by-permission       permission      (?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission
"""

RULES = (
    *_parse_rules(Priority.DENIAL, _DENIALS),
    *_parse_rules(Priority.WORDING, _LICENSE_TEXTS),
    *_parse_rules(Priority.VERSION, _VERSIONS),
    *_parse_rules(Priority.FAMILY, _FAMILIES),
    *_parse_rules(Priority.KEY_PHRASE, _KEY_PHRASES),
    *_parse_rules(Priority.HINT, _HINTS),
)
