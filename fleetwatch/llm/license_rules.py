"""Signatures of licences, as ordered rules over normalised text.

Text is matched as its words in lower case with one space between them, so
``GPL-3.0`` reads ``gpl 3 0``.  A line that ends in a colon names a word that a
text must hold for the rules below it to be tried.  A rule has a weight, a
label and a regular expression.  Weight 3 is a clause of the licence itself or
a machine-readable tag, 2 a notice that names a version, and 1 a mention.
Among rules of one weight that match the same words, the first wins.
"""

from __future__ import annotations

SIGNATURES = r"""
spdx:
    3 apache-2.0 spdx license identifier apache 2 0
    3 mit spdx license identifier mit
    3 mit-0 spdx license identifier mit 0
    3 gpl-2.0-only spdx license identifier gpl 2 0(?: only)?
    3 gpl-2.0-or-later spdx license identifier gpl 2 0 or later
    3 gpl-3.0-only spdx license identifier gpl 3 0(?: only)?
    3 gpl-3.0-or-later spdx license identifier gpl 3 0 or later
    3 lgpl-2.1 spdx license identifier lgpl 2 1(?: only| or later)?
    3 lgpl-3.0 spdx license identifier lgpl 3 0(?: only| or later)?
    3 agpl-3.0 spdx license identifier agpl 3 0(?: only| or later)?
    3 bsd-2-clause spdx license identifier bsd 2 clause
    3 bsd-3-clause spdx license identifier bsd 3 clause
    3 mpl-2.0 spdx license identifier mpl 2 0
    3 isc spdx license identifier isc
    3 zlib spdx license identifier zlib
    3 unlicense spdx license identifier unlicense
    3 cc0-1.0 spdx license identifier cc0 1 0
    3 bsl-1.0 spdx license identifier bsl 1 0
    3 epl-2.0 spdx license identifier epl 2 0
    1 other spdx license identifier [a-z]+

gpl:
    2 gpl-2.0-or-later gpl ?v?2(?: 0)?(?: or (?:any )?later|plus)
    2 gpl-3.0-or-later gpl ?v?3(?: 0)?(?: or (?:any )?later|plus)
    2 gpl-2.0 gpl ?v?2(?: 0)?(?: only)?
    2 gpl-3.0 gpl ?v?3(?: 0)?(?: only)?
    2 lgpl-2.0 lgpl ?v?2(?: 0)?
    2 lgpl-2.1 lgpl ?v?2 1(?: or later| only)?
    2 lgpl-3.0 lgpl ?v?3(?: 0)?(?: or later| only)?
    2 agpl-1.0 agpl ?v?1(?: 0)?
    2 agpl-3.0 agpl ?v?3(?: 0)?(?: or later| only)?
    1 gpl (?:gnu|the|under|license) gpl
    1 lgpl (?:gnu|the|under|license) lgpl
    1 agpl (?:gnu|the|under|license) agpl

gnu:
    3 gpl-1.0 gnu general public license version 1 february 1989
    3 gpl-2.0 gnu general public license version 2 june 1991
    3 gpl-3.0 gnu general public license version 3 29 june 2007
    3 lgpl-2.0 gnu library general public license version 2 june 1991
    3 lgpl-2.1 gnu lesser general public license version 2 1 february 1999
    3 lgpl-3.0 gnu lesser general public license version 3 29 june 2007
    3 agpl-3.0 gnu affero general public license version 3 19 november 2007
    3 gfdl-1.1 gnu free documentation license version 1 1 march 2000
    3 gfdl-1.2 gnu free documentation license version 1 2 november 2002
    3 gfdl-1.3 gnu free documentation license version 1 3 3 november 2008
    2 gpl-2.0-or-later gnu general public license(?: as published by the free software foundation)? (?:either )?version 2 (?:of the license )?or (?:at your option )?any later version
    2 gpl-3.0-or-later gnu general public license(?: as published by the free software foundation)? (?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
    2 gpl-1.0 gnu general public license(?: as published by the free software foundation)?(?: v| version) ?1(?: 0)?
    2 gpl-2.0 gnu general public license(?: as published by the free software foundation)?(?: v| version) ?2(?: 0)?
    2 gpl-3.0 gnu general public license(?: as published by the free software foundation)?(?: v| version) ?3(?: 0)?
    2 lgpl-2.0 gnu library general public license(?: v| version) ?2(?: 0)?
    2 lgpl-2.1 gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: v| version) ?2 1
    2 lgpl-3.0 gnu lesser general public license(?: as published by the free software foundation)?(?: either)?(?: v| version) ?3(?: 0)?
    2 agpl-3.0 gnu affero general public license(?: as published by the free software foundation)?(?: either)?(?: v| version) ?3(?: 0)?
    2 gfdl-1.2 gnu free documentation license(?: v| version) ?1 2
    2 gfdl-1.3 gnu free documentation license(?: v| version) ?1 3
    2 gpl-classpath gnu classpath exception
    1 gpl gnu general public licen[cs]e
    1 gpl gnu public licen[cs]e
    1 lgpl gnu (?:lesser|library) general public licen[cs]e
    1 agpl gnu affero general public licen[cs]e
    1 gfdl gnu free documentation licen[cs]e
    1 gnu-all-permissive gnu all permissive licen[cs]e

affero:
    2 agpl-1.0 affero general public license(?: v| version) ?1(?: 0)?

copyleft:
    3 gpl-3.0 the gnu general public license is a free copyleft license for software and other kinds of works
    1 copyleft strong copyleft licen[cs]e
    1 copyleft weak copyleft licen[cs]e

apache:
    3 apache-2.0 apache license version 2 0 january 2004
    3 apache-2.0 licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
    3 apache-1.1 the apache software license version 1 1
    3 apache-1.0 this product includes software developed by the apache group
    2 apache-2.0 (?:the )?apache (?:software )?licen[cs]e(?: v| version)? ?2(?: 0)?
    2 apache-1.1 apache (?:software )?licen[cs]e(?: v| version)? ?1 1
    2 apache-1.0 apache (?:software )?licen[cs]e(?: v| version)? ?1 0
    2 apache-2.0 apache org licenses license 2 0
    2 apache-2.0 apache 2(?: 0)? licen[cs]ed?
    2 apache-2.0 asl ?2(?: 0)? apache
    2 apache-2.0-llvm apache license v2 0 with llvm exceptions
    1 apache apache (?:software )?licen[cs]ed?

mit:
    2 mit (?:released|licensed|distributed|available|published) under the mit licen[cs]e
    2 mit opensource org licenses mit(?: license)?
    2 mit licen[cs]e mit
    2 mit-0 mit no attribution
    2 mit-modern mit modern variant
    2 mit-x11 mit x11 licen[cs]e
    1 mit (?:the )?(?:expat )?mit licen[cs]ed?

expat:
    2 mit expat licen[cs]e

hereby:
    3 mit permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
    3 bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
    3 ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font software
    3 ncsa permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
    3 icu permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction
    3 unicode permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
    3 ntp permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
    3 isc permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
    3 isc permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
    3 hpnd permission to use copy modify (?:and )?distribute(?: and sell)? this software and its documentation for any purpose is hereby granted without fee
    3 python-cnri cnri hereby grants licensee a nonexclusive royalty free world wide license
    3 psf-2.0 psf hereby grants licensee a nonexclusive royalty free world wide license
    3 permissive copying and distribution of this file with or without modification (?:is|are) hereby permitted
    1 permissive permission is hereby granted

merchantability:
    3 warranty-disclaimer without warranty of any kind express or implied including but not limited to the warranties of merchantability
    3 warranty-disclaimer without even the implied warranty of merchantability or fitness for a particular purpose

redistribution:
    3 bsd redistribution and use in source and binary forms with or without modification are permitted
    3 bsd redistributions? in binary form must reproduce the above copyright notice

redistributions:
    3 bsd redistributions of source code must retain the above copyright notice

endorse:
    3 bsd-3-clause neither the name of .{1,120}? may be used to endorse or promote products derived from this software
    3 bsd-3-clause the names? of .{1,120}? may not be used to endorse or promote products derived from this software

advertising:
    3 bsd-4-clause all advertising materials mentioning features or use of this software must display

bsd:
    2 0bsd (?:0bsd|bsd zero clause|zero clause bsd)(?: licen[cs]e)?
    2 bsd-1-clause bsd (?:1|one) clause
    2 bsd-2-clause (?:simplified|freebsd) bsd licen[cs]e
    2 bsd-2-clause (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?
    2 bsd-3-clause (?:new|modified|revised) bsd licen[cs]e
    2 bsd-3-clause (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?
    2 bsd-3-clause-clear bsd (?:3 clause )?clear licen[cs]e
    2 bsd-4-clause (?:original|old) bsd licen[cs]e
    2 bsd-4-clause (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?
    2 bsd-patent bsd (?:2 clause )?plus patent licen[cs]e
    1 bsd bsd (?:style )?licen[cs]ed?

creative:
    3 cc-by-4.0 creative commons attribution 4 0 international public license
    3 cc-by-sa-4.0 creative commons attribution sharealike 4 0 international public license
    3 cc-by-nc-4.0 creative commons attribution noncommercial 4 0 international public license
    3 cc-by-nd-4.0 creative commons attribution noderivatives 4 0 international public license
    3 cc-by-nc-sa-4.0 creative commons attribution noncommercial sharealike 4 0 international public license
    3 cc-by-nc-nd-4.0 creative commons attribution noncommercial noderivatives 4 0 international public license
    2 cc-by-nc-sa creative commons attribution non ?commercial share ?alike(?: licen[cs]e)?(?: [1-4] [05])?
    2 cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: licen[cs]e)?(?: [1-4] [05])?
    2 cc-by-nc creative commons attribution non ?commercial(?: licen[cs]e)?(?: [1-4] [05])?
    2 cc-by-sa creative commons attribution share ?alike(?: licen[cs]e)?(?: [1-4] [05])?
    2 cc-by-nd creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: licen[cs]e)?(?: [1-4] [05])?
    2 cc-by creative commons attribution(?: licen[cs]e)?(?: [1-4] [05])?
    2 cc0-1.0 creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?
    2 cc-pd creative commons public domain (?:mark|dedication)
    1 creative-commons creative commons(?: licen[cs]ed?)?

creativecommons:
    3 cc-by-nc-sa creativecommons org licenses by nc sa(?: [1-4] [05])?
    3 cc-by-nc-nd creativecommons org licenses by nc nd(?: [1-4] [05])?
    3 cc-by-nc creativecommons org licenses by nc(?: [1-4] [05])?
    3 cc-by-sa creativecommons org licenses by sa(?: [1-4] [05])?
    3 cc-by-nd creativecommons org licenses by nd(?: [1-4] [05])?
    3 cc-by creativecommons org licenses by(?: [1-4] [05])?
    3 cc0-1.0 creativecommons org publicdomain zero(?: 1 0)?
    3 cc-pd creativecommons org publicdomain mark(?: 1 0)?

cc:
    2 cc-by-nc-sa-4.0 cc by nc sa 4 0
    2 cc-by-nc-sa-3.0 cc by nc sa 3 0
    2 cc-by-nc-sa cc by nc sa
    2 cc-by-nc-nd-4.0 cc by nc nd 4 0
    2 cc-by-nc-nd-3.0 cc by nc nd 3 0
    2 cc-by-nc-nd cc by nc nd
    2 cc-by-nc-4.0 cc by nc 4 0
    2 cc-by-nc-3.0 cc by nc 3 0
    2 cc-by-nc cc by nc
    2 cc-by-sa-4.0 cc by sa 4 0
    2 cc-by-sa-3.0 cc by sa 3 0
    2 cc-by-sa-2.5 cc by sa 2 5
    2 cc-by-sa cc by sa
    2 cc-by-nd-4.0 cc by nd 4 0
    2 cc-by-nd-3.0 cc by nd 3 0
    2 cc-by-nd cc by nd
    2 cc-by-4.0 cc by 4 0
    2 cc-by-3.0 cc by 3 0
    2 cc-by-2.5 cc by 2 5
    2 cc-by-2.0 cc by 2 0
    1 cc-by cc by
    2 cc0-1.0 cc0(?: 1 0)?(?: universal)?

mozilla:
    3 mpl-2.0 this source code form is subject to the terms of the mozilla public license v 2 0
    2 mpl-1.0 mozilla public licen[cs]e(?: v| version)? ?1 0
    2 mpl-1.1 mozilla public licen[cs]e(?: v| version)? ?1 1
    2 mpl-2.0 mozilla public licen[cs]e(?: v| version)? ?2(?: 0)?
    2 mpl-2.0 mozilla org mpl 2 0
    1 mpl mozilla public licen[cs]e

mpl:
    2 mpl-1.1 mpl ?v?1 1
    2 mpl-2.0 mpl ?v?2(?: 0)?

eclipse:
    2 epl-1.0 eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?
    2 epl-2.0 eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?
    2 edl-1.0 eclipse distribution licen[cs]e(?: v| version)? ?1(?: 0)?
    1 epl eclipse public licen[cs]e

common:
    2 cpl-1.0 common public licen[cs]e(?: v| version)? ?1(?: 0)?
    2 cddl-1.0 common development and distribution licen[cs]e(?: cddl)?(?: v| version)? ?1 0
    2 cddl-1.1 common development and distribution licen[cs]e(?: cddl)?(?: v| version)? ?1 1
    1 cddl common development and distribution licen[cs]e
    2 cpal-1.0 common public attribution licen[cs]e

european:
    2 eupl-1.1 european union public licen[cs]e(?: eupl)?(?: v| version)? ?1 1
    2 eupl-1.2 european union public licen[cs]e(?: eupl)?(?: v| version)? ?1 2
    1 eupl european union public licen[cs]e

open:
    2 odbl-1.0 open (?:data commons open )?database licen[cs]e(?: odbl)?(?: v?1 0)?
    2 odc-by-1.0 open data commons attribution licen[cs]e(?: v?1 0)?
    2 pddl-1.0 open data commons public domain dedication(?: and)? licen[cs]e
    2 ofl-1.1 sil open font licen[cs]e(?: ofl)?(?: v| version)?(?: ?1 1)?
    2 ogl-uk-2.0 open government licen[cs]e v?2(?: 0)?
    2 ogl-uk-3.0 open government licen[cs]e v?3(?: 0)?
    1 ogl-uk open government licen[cs]e
    2 osl-3.0 open software licen[cs]e(?: osl)?(?: v| version)? ?3(?: 0)?
    1 osl open software licen[cs]e
    2 openldap openldap public licen[cs]e
    2 openssl openssl licen[cs]e
    2 opl-1.0 open publication licen[cs]e(?: v1 0)?
    2 openrail-m open rail ?m? licen[cs]e
    1 open-source open source licen[cs]ed?

openrail:
    2 openrail-m (?:bigscience |creativeml )?openrail(?: ?m| pp)?

academic:
    2 afl-3.0 academic free licen[cs]e(?: v| version)? ?3(?: 0)?
    1 afl academic free licen[cs]e

artistic:
    2 artistic-1.0 artistic licen[cs]e ?1(?: 0)?
    2 artistic-2.0 artistic licen[cs]e ?2(?: 0)?
    1 artistic artistic licen[cs]e

boost:
    2 bsl-1.0 boost software licen[cs]e(?: v| version)?(?: ?1 0)?

business:
    2 busl-1.1 business source licen[cs]e(?: v| version)?(?: ?1 1)?

elastic:
    2 elastic-2.0 elastic licen[cs]e(?: v| version)?(?: ?2(?: 0)?)?

server:
    2 sspl-1.0 server side public licen[cs]e(?: v| version)?(?: ?1)?

microsoft:
    2 ms-pl microsoft public licen[cs]e
    2 ms-rl microsoft reciprocal licen[cs]e

python:
    2 psf-2.0 python software foundation licen[cs]e(?: version 2)?
    2 python-2.0 python licen[cs]e 2 0

zlib:
    2 zlib-acknowledgement zlib libpng licen[cs]e with acknowledgement
    2 zlib zlib(?: libpng)? licen[cs]e

altered:
    3 zlib altered source versions must be plainly marked as such and must not be misrepresented as being the original software

university:
    2 ncsa university of illinois ncsa open source licen[cs]e
    2 bsd (?:the )?regents of the university of california all rights reserved

postgresql:
    2 postgresql postgresql licen[cs]e

ruby:
    2 ruby (?:same terms as )?ruby s? ?licen[cs]e

vim:
    2 vim vim licen[cs]e

wtfpl:
    2 wtfpl wtfpl(?: version 2)?

beerware:
    2 beerware (?:the )?beerware licen[cs]e(?: revision 42)?

unlicense:
    2 unlicense (?:the )?unlicense
    3 unlicense unlicense org

unencumbered:
    3 unlicense this is free and unencumbered software released into the public domain

domain:
    2 public-domain (?:released|dedicated|placed) (?:in)?to the public domain
    2 public-domain this (?:work|text|document|file|software|book) is in the public domain
    2 public-domain no known copyright restrictions public domain
    1 public-domain public domain

gutenberg:
    3 gutenberg the full project gutenberg licen[cs]e
    2 gutenberg project gutenberg (?:tm )?licen[cs]e

llama:
    2 llama-2 llama 2 community licen[cs]e
    2 llama-3 llama 3(?: [0-9])? community licen[cs]e

gemma:
    2 gemma gemma terms of use

reserved:
    2 all-rights-reserved (?:copyright|c) .{1,80}? all rights reserved
    1 all-rights-reserved all rights reserved
    1 some-rights-reserved some rights reserved
    1 no-rights-reserved no rights reserved

proprietary:
    2 proprietary proprietary and confidential
    2 proprietary this (?:software|document|material) is (?:the )?proprietary
    1 proprietary proprietary licen[cs]e

reproduced:
    2 no-reproduction may not be reproduced(?: or transmitted)?(?: in any form)? without (?:the )?(?:prior |express |written )*permission
    2 no-reproduction no part of this (?:book|publication|work|document) may be reproduced

commercial:
    2 non-commercial for non commercial use only
    2 non-commercial (?:personal|educational|research) and non commercial (?:use|purposes)
    2 commercial commercial licen[cs]e agreement

agreement:
    2 eula end user licen[cs]e agreement
    1 proprietary software licen[cs]e agreement

allgemeine:
    1 gpl gnu allgemeine öffentliche lizenz

lizenz:
    2 mit unter der mit lizenz
    2 apache-2.0 unter der apache lizenz(?: version)? 2(?: 0)?
    2 gpl unter der gnu gpl lizenz
    1 other lizenziert unter

licence:
    2 mit sous (?:la )?licence mit
    2 apache-2.0 sous (?:la )?licence apache(?: version)? 2(?: 0)?
    2 cecill-2.1 licence cecill(?: v?2 1)?
    2 etalab-2.0 licence ouverte(?: etalab)?(?: 2 0)?
    1 gpl licence publique générale gnu

licencia:
    2 mit bajo (?:la )?licencia mit
    2 apache-2.0 bajo (?:la )?licencia apache(?: versión)? 2(?: 0)?
    1 gpl licencia pública general de gnu
    1 creative-commons bajo (?:una )?licencia creative commons

vorbehalten:
    1 all-rights-reserved alle rechte vorbehalten

réservés:
    1 all-rights-reserved tous droits réservés

reservados:
    1 all-rights-reserved todos los derechos reservados

remote:
    3 agpl-3.0 remote network interaction use with the gnu general public license

contributors:
    3 bsd this software is provided by the (?:copyright holders|regents|author) and contributors as is

educational:
    2 ecl-2.0 educational community licen[cs]e(?: v| version)? ?2(?: 0)?
"""
