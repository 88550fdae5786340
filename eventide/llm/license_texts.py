"""Sentences that tell a license by its own wording, where no name needs to stand.

One per line: label, priority, keywords and the sentence. Sentences are compared as
words, so line breaks, comment signs and punctuation do not matter. Notices that name a
version have priority 6, sentences of one license 4, and those that a family shares 3.
"""

SENTENCES = """
mit | 4 | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 4 | substantial portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | 4 | noninfringement | the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable
x11 | 4 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
json | 4 | evil | the software shall be used for good not evil
isc | 4 | hereby granted | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
isc | 4 | hereby granted | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | 4 | hereby granted | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | 4 | hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
hpnd | 4 | hereby granted | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
postgresql | 4 | hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd | 3 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 3 | redistributions | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | 3 | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd-2-clause | 4 | materials provided | other materials provided with the distribution this software is provided by
bsd-3-clause | 4 | endorse contributors | nor the names of its contributors may be used to endorse or promote products derived from this software
bsd-3-clause | 4 | endorse contributors | nor the names of contributors may be used to endorse or promote products derived from this software
bsd-4-clause | 4 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause-clear | 4 | patent | no express or implied licenses to any party s patent rights are granted by this license
apache-1.1 | 4 | apache | this product includes software developed by the apache software foundation http www apache org alternately this acknowledgment may appear in the software itself
apache-2.0 | 6 | apache | licensed under the apache license version 2 0
apache-2.0 | 6 | apache | http www apache org licenses license 2 0
apache-2.0 | 6 | apache | https www apache org licenses license 2 0
apache-2.0 | 4 | contributor perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of
apache-2.0 | 4 | derivative | you must cause any modified files to carry prominent notices stating that you changed the files and you must retain in the source form of any derivative works
apache-2.0 | 4 | licensor | unless required by applicable law or agreed to in writing licensor provides the work
gpl-1.0 | 6 | general public | gnu general public license as published by the free software foundation either version 1
gpl-2.0 | 6 | general public | gnu general public license as published by the free software foundation either version 2
gpl-2.0 | 6 | general public | gnu general public license as published by the free software foundation version 2
gpl-2.0 | 6 | general public | gnu general public license version 2 as published by the free software foundation
gpl-2.0 | 6 | general public | gnu general public license version 2 june 1991
gpl-3.0 | 6 | general public | gnu general public license as published by the free software foundation either version 3
gpl-3.0 | 6 | general public | gnu general public license as published by the free software foundation version 3
gpl-3.0 | 6 | general public | gnu general public license version 3 29 june 2007
gpl | 3 | freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-2.0 | 4 | verbatim | you may copy and distribute verbatim copies of the program s source code as you receive it in any medium
gpl-2.0 | 4 | program | you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program
gpl-3.0 | 4 | verbatim | you may convey verbatim copies of the program s source code as you receive it in any medium
gpl-3.0 | 4 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.0 | 6 | general public | gnu library general public license as published by the free software foundation either version 2
lgpl-2.1 | 6 | general public | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-2.1 | 6 | general public | gnu lesser general public license version 2 1 february 1999
lgpl-3.0 | 6 | general public | gnu lesser general public license as published by the free software foundation either version 3
lgpl-3.0 | 6 | general public | gnu lesser general public license version 3 29 june 2007
lgpl-2.1 | 4 | verbatim library | you may copy and distribute verbatim copies of the library s complete source code as you receive it in any medium
lgpl-3.0 | 4 | combined | you may convey a combined work under terms of your choice that taken together effectively do not restrict modification
agpl-3.0 | 6 | affero | gnu affero general public license as published by the free software foundation either version 3
agpl-3.0 | 6 | affero | gnu affero general public license version 3 19 november 2007
agpl-3.0 | 4 | remotely | your modified version must prominently offer all users interacting with it remotely through a computer network
gfdl-1.3 | 6 | documentation | gnu free documentation license version 1 3
gfdl-1.2 | 6 | documentation | gnu free documentation license version 1 2
gfdl | 3 | invariant | with no invariant sections no front cover texts and no back cover texts
mpl-1.1 | 6 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0 | 6 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 4 | incompatible | this source code form is incompatible with secondary licenses
epl-1.0 | 6 | eclipse | made available under the terms of the eclipse public license v1 0
epl-2.0 | 6 | eclipse | made available under the terms of the eclipse public license 2 0
epl-2.0 | 6 | eclipse | made available under the terms of the eclipse public license v 2 0
epl | 3 | recipient | any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement
cddl-1.0 | 6 | common development | the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0 | 6 | boost | distributed under the boost software license version 1 0
bsl-1.0 | 4 | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
zlib | 4 | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | 4 | misrepresented | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | 4 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 4 | anyone | anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
wtfpl | 4 | fuck | you just do what the fuck you want to
cc0-1.0 | 4 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
cc0-1.0 | 4 | waived | has waived all copyright and related or neighboring rights to this work
cc-by-4.0 | 6 | creative | creative commons attribution 4 0 international
cc-by-3.0 | 6 | creative | creative commons attribution 3 0
cc-by-sa-4.0 | 6 | creative | creative commons attribution sharealike 4 0 international
cc-by-sa-3.0 | 6 | creative | creative commons attribution sharealike 3 0
cc-by-sa-3.0 | 6 | creative | creative commons attribution share alike 3 0
cc-by-nc-4.0 | 6 | creative | creative commons attribution noncommercial 4 0 international
cc-by-nc-sa-4.0 | 6 | creative | creative commons attribution noncommercial sharealike 4 0 international
cc-by-nd-4.0 | 6 | creative | creative commons attribution noderivatives 4 0 international
cc-by-nc-nd-4.0 | 6 | creative | creative commons attribution noncommercial noderivatives 4 0 international
cc-by-4.0 | 6 | creativecommons | creativecommons org licenses by 4 0
cc-by-sa-4.0 | 6 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-nc-4.0 | 6 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-sa-4.0 | 6 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nd-4.0 | 6 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-nd-4.0 | 6 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-3.0 | 6 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-3.0 | 6 | creativecommons | creativecommons org licenses by sa 3 0
cc0-1.0 | 6 | creativecommons | creativecommons org publicdomain zero 1 0
ofl-1.1 | 6 | font | this font software is licensed under the sil open font license version 1 1
ofl-1.1 | 4 | font | neither the font software nor any of its individual components in original or modified versions may be sold by itself
artistic-2.0 | 4 | redistributed | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
artistic-1.0 | 4 | artistic | the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
openssl | 4 | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ncsa | 4 | sublicense | to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
psf-2.0 | 4 | psf | psf hereby grants licensee a nonexclusive royalty free world wide license to reproduce analyze test perform and or display publicly
php-3.01 | 4 | php | products derived from this software may not be called php nor may php appear in their name
sspl-1.0 | 4 | service | if you make the functionality of the program or a modified version available to third parties as a service you must make the service source code available
busl-1.1 | 4 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
eupl-1.2 | 6 | eupl | licensed under the eupl version 1 2
ms-pl | 4 | portion | if you distribute any portion of the software in source code form you may do so only under this license by including a complete copy of this license with your distribution
upl-1.0 | 4 | hereby granted | subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software associated documentation and or data
w3c | 4 | licensee | by obtaining using and or copying this work you the licensee agree that you have read understood and will comply with the following terms and conditions
odbl-1.0 | 6 | database | made available under the open database license
beerware | 4 | beer | if we meet some day and you think this stuff is worth it you can buy me a beer in return
vim | 4 | vim | there are no restrictions on distributing unmodified copies of vim except that they must include this license text
curl | 4 | hereby granted | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement of third party rights
"""
