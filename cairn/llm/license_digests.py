"""Digests of common licence texts in canonical form: whole files, their terms without title and appendix, and
the notices that they ask for in source files."""

#: Licence identifier, first words, length and SHA-256 of each text.
DIGESTS = [
    ("Apache-2.0", "apache license version 2", 9926, "ef36af97727268b60fb709836c24580bed9887f649dba6f0fd9ef4b18232fd25"),
    ("Apache-2.0", "licensed under the apache", 501, "7a46cf4a5d56898d746584f4fe57bdf571d600a8f39d21063431d88929f803c7"),
    ("Apache-2.0", "terms and conditions for", 8773, "dd6b373e28950376ea177a601b11ba7f0238e579d5802f43e69921c313c82549"),
    ("Apache-2.0", "terms and conditions for", 8801, "fc9db7a0164e7200da89e02c3227560cc6bf5b50226261135c541f76ac8098f9"),
    ("Artistic-1.0", "the artistic license preamble", 5833, "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2"),
    ("BSD-2-Clause", "redistribution and use in", 1197, "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30"),
    ("BSD-3-Clause", "bsd 3 clause license", 1407, "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15"),
    ("BSD-3-Clause", "redistribution and use in", 1386, "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2"),
    ("CC0-1.0", "creative commons legal code", 6691, "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"),
    ("CC0-1.0", "statement of purpose the", 6181, "bb878d68e2bd11ce5ffb0510fa88413b5dfd6d8fe1de780da66de6f74cf984af"),
    ("GFDL-1.2", "gnu free documentation license", 19611, "452eaadd998b06b62a51be424c021eea5228803a2773e147818b9cd429a60d64"),
    ("GFDL-1.3", "gnu free documentation license", 22047, "c6db6132e3f9cfc574a0348860b9e8a36b70ab711ca7ec85d9c61871c2d90e55"),
    ("GPL-1.0", "gnu general public license", 11797, "eafda7cb5e995143f4d45ef2107eb160d6856afabed7c48b1b317303bc40a7e6"),
    ("GPL-1.0", "preamble the license agreements", 9167, "5602e195886282e2e70886a9a6562b4421c5d89ade7051bb82f9ded288f1330e"),
    ("GPL-1.0", "preamble the license agreements", 9195, "018aaaf7231e8a3c8e8a0800c7e593914a330040252f5dc554e1817d1a27f2d4"),
    ("GPL-1.0", "this program is free", 218, "230eeee75b07fa71e4b1823e952c8e16292a543503bddcf2c8167da4b47a93d5"),
    ("GPL-2.0", "gnu general public license", 17149, "633db8412bbb99b0672b664e80d260461a3f7fb1c14a45c614eb6124876ce2a7"),
    ("GPL-2.0", "preamble the licenses for", 14235, "07f9dc67ef43f8488ad21cd89644097f06a71dca46dd84f7c712db10702b0dea"),
    ("GPL-2.0", "preamble the licenses for", 14263, "98e760555ff723908d803b23140ebd264fee15e7615bf9486faa0f8f6596c34f"),
    ("GPL-2.0", "this program is free", 233, "a311bfb80ef013414e08cf2ea0128d424ffe3b22888612edd81cc8f04be43f8d"),
    ("GPL-3.0", "gnu general public license", 33441, "969fd5d620157eced8b632e4ba7154859f195397976b89e7ee716615116fc70a"),
    ("GPL-3.0", "preamble the gnu general", 30773, "80d2bf43efa136ac2e7270ccf874f8bcfa290c73ed98846547ea57c88da9dc77"),
    ("GPL-3.0", "preamble the gnu general", 30801, "fad6d14122ae5943ea05f9e4d48194524a0b701f034fd22c7dded3e6c296c742"),
    ("GPL-3.0", "this program is free", 233, "66237b20dfaa335f5c003a3da64555538643deb65ca015c0d5fa588527312c4e"),
    ("LGPL-2.0", "gnu library general public", 24162, "1f1ace2d2c5e80547f3f0517299934f8d456c17a9a9939250e76087b010f5614"),
    ("LGPL-2.0", "preamble the licenses for", 21899, "5478d5a745a3ab1396a1d5db25a9869a5d318700fcf78f26f687effd8e10df4a"),
    ("LGPL-2.0", "preamble the licenses for", 21927, "d4689245f0c71022ce729821274153c787fdebe2e92f0de1f6d3c23326a5f619"),
    ("LGPL-2.0", "this library is free", 241, "c43dfbfc98e82261cca55e0f23ef1f050e26d0c829a70e80ef1e1d02c19576cc"),
    ("LGPL-2.1", "gnu lesser general public", 25249, "6eacb2e57ceb0cc63a48b9b4e3181e4b691c27408dfd80dc12bafc4bffff46b5"),
    ("LGPL-2.1", "preamble the licenses for", 22946, "2ef2859ae4577e1d4a14d215abfe8c8b9f6e4ba7dca97a8b81b6c205bf62d7ad"),
    ("LGPL-2.1", "preamble the licenses for", 22974, "73ac55304afe4c219acdd0cb7683daf4fe3772c9b493da4a095d93a7789311d5"),
    ("LGPL-2.1", "this library is free", 242, "3d43f3599cd8306a5e9c7255077f3c826a7543312eda4ecf9d50975abeb8e95f"),
    ("LGPL-3.0", "gnu lesser general public", 7104, "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("LGPL-3.0", "this version of the", 6930, "3c109b32fc12cedb18f514c338498353cbbafbc7ad3aa3aed8c864396943f25a"),
    ("MPL-1.1", "mozilla public license version", 22448, "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986"),
    ("MPL-2.0", "1 definitions 1 1", 14306, "c0f855aacb6ac1c86bcdd1334db61014d14898798ae14888fea5446cbb9d32e3"),
    ("MPL-2.0", "mozilla public license version", 14341, "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"),
    ("MPL-2.0", "this source code form", 184, "acb0bece3dc447740b87a4db23e0d425157552e4a33f273241a94444c2368900"),
]
