"""Known licences in texts, by digest of a canonical form.

The canonical form ignores case, punctuation, layout, copyright lines and
variant spellings, so re-wrapped and re-dated copies of a licence have one
digest. Whole texts are joined to the digests of known licences; so are single
lines that speak of a licence, which finds notices such as SPDX headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licences by SPDX identifier.
LICENSES = {
    "MIT": MIT,
    "ISC": f"{ISC_GRANT}{ISC_CONDITION} {ISC_WARRANTY}",
    "0BSD": f"{ISC_GRANT}. {ISC_WARRANTY}",
    "BSD-2-Clause": f"{BSD_GRANT} {BSD_WARRANTY}",
    "BSD-3-Clause": f"{BSD_GRANT} {BSD_NAMES} {BSD_WARRANTY}",
}
#: Digests of longer licences by SPDX identifier: with and without the advice after their terms, and with the title on
#: a line of its own or not.
DIGESTS = {
    "Apache-2.0": [
        "5408a06ad8062719c7bd2770bbbe1361ae7d1028d2c0010e4bb48530eedae314",
        "036b5ff6d47b44974c624da95e5bf0ac7ddfe5030e41dfa7ff8ac0c1daa9f32b",
        "e9bb69e286d508b3809b5aeb60c8c9557a833c11153f5e62e3591fd639d8c1e5",
        "f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe",
        "a2082abffbe6a9a9c30d4b634e1a33de9e8a1aaaea82a99d92fb20a980d9446b",
        "6aa661403864282a4d084f1551e8149a5f1a7b5e8b05b6db8e1a8a28d0badc64",
    ],
    "GPL-1.0": [
        "aa0283ef02e1072f31360ff68dce9d25ef516a1935048242be8235143b9ceb9e",
        "ec8a6b7d70e9f225b63d3962ed5b4721373f5535d7b967a06722b0d621f6892a",
        "f22b702bda6a0348df7b99b8c06c3a24feaa291b10713089a93a778810f11fab",
        "74d0cd23803c9754c36f6ca0e1af411b418ed6b6564e757472bf0d870a1b5d1b",
        "24dda40219c254a8a06d3bfbc39abd1cb959ab844d238f8c4a50847770ddfebd",
        "af30c0af27b90ec812acdb040f3dcc944a87cd893456690efe35063f39e3eeeb",
    ],
    "GPL-2.0": [
        "8471611175c1f4dbdab1e925a254dae19e61f7fc1a041f787039aae6c63a5c1d",
        "331b500eb3c5ee796906547305df82fff4a35b3aa03c1d3ea84d32078292b2e6",
        "85f8b10454f175f72b3b26408affb942e7d63794173cb26a7e456c8ac1b7e23d",
        "1551b61aa183f987ecceedd8966ec1e9b2da3848f8862c2adedc0d82f41904ca",
        "a94437b9d88da4c876b7f24826d67f8d272471a359e2ab7854a62e81d9c08463",
        "c67cc53030ae25fe2e2f0143b59060eca5ad89da8d2beca1445641234d29fc88",
    ],
    "GPL-3.0": [
        "25c090443e3540e3493172ea88c9181108effea290e12e68da7dcd1c51b4cd7a",
        "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
        "7649ebbf3b070f38d710d6c6b656cbe1d02e00991423dedb73cb040e73d42572",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "888dd3b6e21b31412e3e47000b49d18dbd8f52fb42ccb5fc3108c8ca3c150b16",
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
    ],
    "LGPL-2.0": [
        "f17ebefdba4ae01060494f3396c1bc854578b6eaafaa6fe8abcf7a94e7fc2a6e",
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "1bcddbd821db9aff439d7cd0cc29582bde4192194dead3bbf1218f38ca99554f",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "9c23d4ec08c96de18510022fc734a8ee0a97727299d09046fc5ce263d269352e",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
    ],
    "LGPL-2.1": [
        "50866b22e296e073a398813dc84c4c9dec94ed1ee7d617c063eb6851a562b9d4",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "1b0f2373f80527d4e0de3c4558c0b3804f46c844770e82398a9876c782f360f9",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "02d1c6765d5d7d83c080934e4f4d4e8a534db157a3addff8d581f70e285a297a",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
    ],
    "LGPL-3.0": [
        "e1c7b25e9116bcad127297bbfb82e6a89822822ba6bfa3af9eae995aad877765",
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "1e5b0d6626b98e9f07d4d62fc1b060e7ddfc9f94ad38ae53dcc7d5c484db310c",
        "3f0343dd4f3b064be36e0c6584737c9b7bb5c322721694563f9009e088ce96d1",
    ],
    "MPL-2.0": [
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
}
#: How notices name a licence, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
NOTICES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This software is licensed under the {}",
    'Licensed under the {} (the "License");',
    'Licensed under the {} (the "License"); you may not use this file except in compliance with the License.',
)
#: An SPDX header names a licence by its identifier; those of the GNU licences may say which versions are meant.
SPDX_HEADER = "SPDX-License-Identifier: {}"
SPDX_VERSIONS = ("-only", "-or-later", "+")

#: Spellings that count as the same word.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noncommercial": "non commercial",
    "favour": "favor",
    "per cent": "percent",
    "copyright owner": "copyright holder",
}
#: How a copyright line starts. A wrapped sentence may have the same word or a list mark (c) at the start of a line.
COPYRIGHT_LINE = (
    r"copyright\b(?!,?\s*$|[,.;)]|\s+(?:holders?|owners?|notices?|laws?|licen[cs]es?|interests?|statements?|treaty|disclaimer"
    r"|permission|status|material|on|or|and|in|to|is|for|as|under|rights?|resulting|does|that|which|can|will|applies"
    r"|are|if|doctrines?|ownership|the\s+(?:software|library)|the(?=\s*$))\b)"
    r"|\(c\)\s*(?:copyright|\d)|©|all rights reserved"
)


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines, titles, punctuation and variant spellings."""
    text = F.regexp_replace(text, rf"(?im)^[\s#*/;-]*({COPYRIGHT_LINE}).*$", " ")
    text = F.regexp_replace(text, r"(?i)\A\s*(the )?[\w -]{0,40}licen[cs]e\s*(\(\w+\))?\s*\n", " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def license_scan(documents: DataFrame) -> DataFrame:
    """Find documents that are a known licence, or have a line that is a known notice.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``digest`` of the whole text (null for a text
    without a letter or digit), ``license`` (SPDX identifier if the whole text is
    one, else null) and ``notices`` (sorted identifiers of the licences that whole
    lines name, empty if none).
    """
    known = [(name, text, True) for name, text in LICENSES.items()]
    known += [(i, form.format(name), False) for i, names in NAMES.items() for name in names for form in NOTICES]
    known += [(i, SPDX_HEADER.format(i), False) for i in {*LICENSES, *DIGESTS, *NAMES}]
    known += [(i, SPDX_HEADER.format(i + v), False) for i in {*DIGESTS, *NAMES} if "GPL" in i for v in SPDX_VERSIONS]
    known = documents.sparkSession.createDataFrame(known, "license string, text string, is_whole boolean")
    known = known.select("license", "is_whole", digest(F.col("text")).alias("digest"))
    longer = [(name, True, value) for name, values in DIGESTS.items() for value in values]
    known = known.union(documents.sparkSession.createDataFrame(longer, known.schema)).distinct()

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"(?i)licen[cs]e|\bgpl\b"))
    rows = rows.select("doc_id", F.posexplode(F.concat(F.array("text"), lines)).alias("line", "text"))
    rows = rows.select("doc_id", (F.col("line") == 0).alias("is_whole"), canonical(F.col("text")).alias("text"))
    rows = rows.select("doc_id", "is_whole", F.expr("if(text = '', NULL, sha2(text, 256))").alias("digest"))
    return (
        rows.join(known, ["digest", "is_whole"], "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("is_whole"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("is_whole"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~F.col("is_whole"), F.col("license")))).alias("notices"),
        )
    )
