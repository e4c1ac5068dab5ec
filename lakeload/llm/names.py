"""Find the names of persons in a text by lists, titles, form and context.

A name is taken whole, and each of its words counts as a name wherever the text repeats it.
"""

from __future__ import annotations

import re

#: Given names by script and gender; each is replaced by another of its list.
GIVEN_NAMES = {
    ("latin", "female"): """Anna Maria Emma Laura Julia Sophie Claire Camille Elena Carmen Lucia Mary Sarah Emily Susan Karen Petra Sabine Ursula Monika
        Jennifer Patricia Linda Elizabeth Barbara Jessica Lisa Nancy Betty Sandra Margaret Ashley Kimberly Donna Carol Michelle Amanda Melissa Deborah
        Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine Helen Debra Rachel Carolyn Janet
        Catherine Heather Diane Olivia Julie Joyce Victoria Ruth Virginia Lauren Kelly Christina Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline
        Martha Madison Teresa Gloria Sara Janice Ann Anne Kathryn Abigail Sophia Frances Jean Alice Judy Isabella Amber Denise Danielle Marilyn
        Beverly Charlotte Natalie Theresa Diana Brittany Doris Kayla Alexis Lori Marie Eleanor Lucy Molly Zoe Chloe Ella Mia Amelia Ava Harper Fiona Gemma
        Siobhan Aoife Niamh Erin Kate Katie Jane Ellen Edith Esther Florence Agnes Ingrid Astrid Greta Gretchen Heidi Heike Helga Hildegard Ilse Inge Jutta
        Karin Katharina Katrin Kerstin Lena Leonie Lotte Magdalena Manuela Margarete Marlene Martina Mathilde Nadine Renate Silke Simone Stefanie Susanne
        Svenja Tanja Ulrike Ute Waltraud Birgit Brigitte Christa Claudia Cornelia Dagmar Elke Elisabeth Erika Eva Franziska Friederike Gabriele Gerda Gisela
        Hannelore Johanna Amélie Aurélie Béatrice Brigitta Caroline Cécile Céline Chantal Colette Corinne Delphine Élise Élodie Émilie Estelle Françoise
        Geneviève Hélène Isabelle Jeanne Joséphine Juliette Louise Lucie Madeleine Manon Margaux Marguerite Marion Mathilda Mélanie Monique Nathalie Noémie
        Odile Océane Pauline Sandrine Solène Sylvie Valérie Véronique Virginie Yvette Yvonne Adriana Alejandra Alicia Ana Beatriz Blanca Carolina Catalina
        Concepción Consuelo Cristina Daniela Dolores Esperanza Fernanda Francisca Gabriela Guadalupe Inés Isabel Josefa Juana Leticia Lorena Lourdes Luisa
        Margarita María Mariana Marta Mercedes Montserrat Natalia Nuria Paloma Paola Patrícia Pilar Raquel Rocío Rosa Rosario Silvia Sofía Sofia Susana
        Valentina Verónica Ximena Yolanda Bianca Chiara Federica Francesca Giovanna Giulia Ilaria Lucía Ludovica Alessandra Antonella Donatella Elisa Serena
        Agnieszka Aleksandra Barbora Dorota Ewa Joanna Justyna Katarzyna Krystyna Małgorzata Zofia Olga Tatiana Svetlana Irina Oksana Ekaterina Anastasia
        Ludmila Nadezhda Larisa Fatima Aisha Khadija Leila Layla Maryam Zainab Noor Yasmin Amina Samira Priya Anjali Deepika Kavita Lakshmi Sunita Pooja
        Neha Aishwarya Mei Xiu Ling Yuki Sakura Haruka Yoko Keiko Minji Soojin Thi Nguyet Freya Sigrid Solveig Linnea Maja Annika Saskia Femke Anouk""",
    ("latin", "male"): """John James Robert Michael David Thomas Peter Hans Klaus Stefan Pierre Antoine Louis Carlos Miguel Diego Javier Paul Martin
        William Richard Joseph Charles Christopher Daniel Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Edward
        Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack
        Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy Walter Christian Keith Roger Terry Austin Sean Gerald Carl
        Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph
        Bobby Russell Bradley Philip Phillip Eugene Tom Tim Tony Mike Bob Bill Jim Jimmy Johnny Steve Dave Dan Ben Sam Max Oliver Harry Charlie Oscar Liam
        Connor Callum Angus Hamish Duncan Graham Nigel Trevor Simon Stuart Neil Ian Colin Derek Hugh Leonard Leon Felix Lukas Ludwig Lucas Luca Jonas Elias Fabian
        Florian Tobias Sebastian Matthias Markus Andreas Jürgen Jörg Jens Uwe Wolfgang Werner Helmut Heinz Heinrich Horst Günter Günther Gerhard Friedrich
        Franz Ernst Erich Dieter Dietrich Detlef Christoph Bernd Bernhard Axel Achim Anton Karl Kai Lars Lutz Manfred Norbert Olaf Otto Rainer Reinhard Rolf
        Rüdiger Siegfried Sven Thorsten Torsten Ulrich Volker Wilhelm Wilfried Joachim Johannes Josef Alain Albertine Alexandre André Arnaud Aurélien Baptiste
        Benoît Bernard Bertrand Cédric Christophe Claude Clément Didier Édouard Émile Emmanuel Étienne Fabrice François Franck Frédéric Gaston Georges Gérard
        Gilles Guillaume Guy Henri Hervé Hugo Jacques Jérôme Jules Julien Laurent Léon Loïc Luc Lucien Marc Marcel Mathieu Maxime Michel Nicolas Olivier
        Pascal Philippe Quentin Raphaël Rémi René Romain Sébastien Serge Stéphane Sylvain Théo Thierry Tristan Victor Xavier Yves Adrián Agustín Alberto
        Alejandro Alfonso Alfredo Álvaro Andrés Ángel Antonio Arturo Eduardo Emilio Enrique Ernesto Esteban Federico Felipe Fernando Francisco Gerardo
        Gonzalo Guillermo Gustavo Héctor Ignacio Iván Jaime Joaquín Jorge José Julio Leonardo Lorenzo Luis Manuel Marcos Mario Mateo Mauricio Nicolás Óscar
        Pablo Pedro Rafael Ramón Raúl Ricardo Roberto Rodrigo Rubén Salvador Santiago Sergio Tomás Vicente Alessandro Andriy Claudio Davide Fabio Filippo
        Francesco Giacomo Gianluca Giovanni Giuseppe Luigi Marco Massimo Matteo Paolo Pietro Riccardo Stefano Umberto Vincenzo João Paulo Tiago Andrzej
        Grzegorz Jakub Jan Janusz Jarosław Krzysztof Łukasz Maciej Marcin Marek Mateusz Michał Paweł Piotr Tomasz Wojciech Zbigniew Vladimir Dmitri Dmitry
        Sergei Sergey Boris Igor Ivan Mikhail Nikolai Oleg Yuri Alexei Andrei Mohammed Muhammad Mohamed Ahmed Ali Hassan Hussein Omar Ibrahim Khalid Mustafa
        Yusuf Abdullah Tariq Karim Mehmet Emre Murat Raj Rahul Amit Anil Arjun Sanjay Suresh Vijay Vikram Ravi Deepak Rajesh Wei Hiroshi Kenji Takashi Haruto
        Satoshi Minho Jinwoo Sungho Nguyen Bjørn Erik Gustav Henrik Magnus Mikael Nils Olof Pieter Willem Joost Sander""",
    ("cyrillic", "female"): """Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Юлия Людмила Галина Валентина Марина Оксана
        Дарья Виктория Ксения Полина Александра Евгения Лариса Тамара Зинаида Маргарита Алина Алёна Яна Кристина Вероника Софья София Елизавета Варвара
        Раиса Антонина Жанна Инна Нина Лидия Диана Наталия Татьяна Анжелика Олеся Леся Надежда Вера Любовь""",
    ("cyrillic", "male"): """Иван Сергей Дмитрий Андрей Алексей Николай Михаил Павел Александр Владимир Евгений Максим Виктор Юрий Олег Игорь Антон Артём
        Артем Роман Денис Константин Василий Пётр Петр Григорий Борис Вячеслав Станислав Валерий Анатолий Геннадий Леонид Кирилл Никита Илья Егор Тимофей
        Фёдор Федор Семён Степан Тарас Богдан Руслан Тимур Вадим Виталий Глеб Лев Матвей Георгий Аркадий Ярослав Святослав""",
}
GIVEN_NAMES = {kind: " ".join(dict.fromkeys(names.split())) for kind, names in GIVEN_NAMES.items()}
#: Given names that are words or places too; they count only beside another word of a name.
_WORDS_TOO = set("""amber ashley austin ava ben bill blanca bob carol christian consuelo dan dolores donna ella erin esperanza esther ewa florence frank gloria grant guy
    harper jack jan jean jordan joy joyce kai kelly leon ling logan lourdes luc madison manon mark mason max mei mercedes mia olaf oscar paloma pilar raj ravi
    rosa rosario roy salvador santiago scott sofia sydney thi tim tyler ute valencia vera victoria virginia wei will xiu
    вера любовь надежда лев роман""".split())
#: Family names that make a name of the capitalised word before them.
_FAMILY_NAMES = set("""smith johnson williams brown jones garcia miller davis rodriguez martinez hernandez lopez gonzalez wilson anderson thomas taylor moore
    jackson martin lee perez thompson white harris sanchez clark ramirez lewis robinson walker young allen king wright scott torres nguyen hill flores green adams
    nelson baker hall rivera campbell mitchell carter roberts gomez phillips evans turner diaz parker cruz edwards collins reyes stewart morris morales murphy cook
    rogers gutierrez ortiz morgan cooper peterson bailey reed kelly howard ramos kim cox ward richardson watson brooks chavez wood james bennett gray mendoza ruiz
    hughes price alvarez castillo sanders patel myers ross foster jimenez powell jenkins perry russell sullivan bell coleman butler henderson barnes fisher
    vasquez simmons romero jordan patterson alexander hamilton graham reynolds griffin wallace moreno west cole hayes bryant herrera gibson ellis tran medina
    müller schmidt schneider fischer weber meyer meier maier wagner becker schulz schulze hoffmann hofmann schäfer koch bauer richter klein wolf schröder neumann
    schwarz zimmermann braun krüger hartmann lange werner krause lehmann köhler herrmann könig walter huber kaiser fuchs peters scholz möller weiß jung hahn vogel
    keller günther frank berger winkler roth beck lorenz baumann franke albrecht schuster simon ludwig böhm winter kraus martens vogt stein jäger otto sommer groß
    seidel heinrich brandt haas schreiber graf dietrich ziegler kuhn kühn pohl engel horn busch bergmann
    bernard dubois durand moreau laurent lefebvre leroy roux fournier morel girard bonnet dupont lambert fontaine rousseau mercier blanc guérin boyer garnier
    chevalier gauthier perrin robin clément morin nicolas henry roussel mathieu gautier masson marchand duval denis dumont lemaire noël meyer dufour
    garcía rodríguez gonzález fernández lópez martínez sánchez pérez gómez jiménez hernández díaz álvarez muñoz gutiérrez alonso navarro domínguez vázquez gil
    serrano suárez delgado castro ortega rubio marín sanz núñez iglesias medina garrido cortés rossi russo ferrari esposito bianchi romano colombo ricci marino greco
    silva santos oliveira souza pereira ferreira almeida costa nowak kowalski wiśniewski khan singh kumar sharma gupta ahmed hussain wang zhang chen yang huang zhao
    zhou tanaka suzuki sato watanabe yamamoto nakamura kobayashi park choi""".split())
_FAMILY_FORM = re.compile(r".{2,}(?:sson|[aeo]nsen|[eo]wsk[iya]|insk[iya]|[eo]vi[cć]|escu|enko|oğlu|shvili|opoulos|ström|quist|[aáeéií]nd?ez|[ií]guez|[оеё]ва?|ский|ская|енко|швили)")
_TITLES = set("""mr mrs ms miss mister mx dr prof professor doctor sir lady lord madam judge senator captain sergeant detective nurse uncle aunt dear
    herr herrn frau fräulein doktor lieber monsieur madame mademoiselle mme mlle cher chère maître señor señora señorita sr sra srta don doña querido querida
    signor signora dottor senhor senhora pan pani господин госпожа товарищ доктор профессор дорогой дорогая уважаемый уважаемая""".split())
_DOTTED = "Mr|Mrs|Ms|Mx|Dr|Prof|Sr|Sra|Srta|Hr|Fr|Mme|Mlle|MR|MRS|MS|DR"
#: Capitalised words that are never part of a name.
_OTHER = set("""a an the and or but of in on at by to for from with as is are was were has had have will would can could may did does do not no yes if when while
    after before then there here this that these those he she it they we you i his her its their our your my who what where why how so also all
    und oder aber der die das den dem des ein eine einer im am zu mit von für aus bei nach ist sind war hat haben wird kann er sie es wir ihr ich nicht auch wenn als dass
    et ou mais le la les un une des du de dans sur pour par avec est sont était il elle ils elles nous vous je ce cette qui que
    y o pero el los las una del en con por para es son era él ella ellos que se su
    и или но в на с по к у о из за для от он она они мы вы я это как что не
    monday tuesday wednesday thursday friday saturday sunday january february march april june july august september october november december
    montag dienstag mittwoch donnerstag freitag samstag sonntag januar februar märz mai juni juli oktober dezember
    customer customers team friends reader readers editor colleagues committee god diary street road avenue university inc ltd gmbh corp company""".split())
_ARTICLES = ("the ", "The ", "der ", "die ", "das ", "den ", "dem ", "Der ", "Die ", "Das ", "le ", "la ", "les ", "el ", "los ", "las ", "Le ", "La ", "Les ", "El ", "Los ", "Las ")
_INTRODUCED = ("name is ", "named ", "name was ", "Name: ", "name: ", "heiße ", "heißt ", "namens ", "Name ist ", "m'appelle ", "s'appelle ", "nommé ", "nommée ", "me llamo ",
               "se llama ", "llamado ", "llamada ", "зовут ", "по имени ")
_SPEAKS = re.compile(r",?(?: \(?\d\d\)?,?)? (?:said|says|told|asked|replied|wrote|writes|added|explained|was born|lives in|sagte|sagt|schrieb|fragte|erklärte|wurde geboren|a dit|dit|écrit"
                     r"|dijo|dice|escribió|сказал|сказала|написал|написала|родился|родилась)\b| \((?:born|geb\.|née?|nacid[oa]|\*|aged) ?")

_UPPER = "[" + "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper()) + "]"
_LETTER = r"[^\W\d_]"
_PART = rf"{_UPPER}\.(?!\w)|(?:{_DOTTED})\.|{_UPPER}{_LETTER}*(?:(?:['’](?={_UPPER})|-){_LETTER}+)*"
_BETWEEN = r"[ \t\xa0]+(?:(?:von|van|vom|zu|zur|de|del|della|der|den|di|da|dos|du|la|las|los|le|ter|ten|bin|ibn|al|el|y|e|af|av)[ \t\xa0]+){0,3}(?:d['’]|al-|el-)?"
_RUN = re.compile(rf"(?<!\w)(?:{_PART})(?:{_BETWEEN}(?:{_PART}))*")
_PARTS = re.compile(_PART)
#: The words of a name that tell who it is: not particles, and not the O of O'Brien.
NAME_WORD = re.compile(rf"(?<!{_LETTER}){_UPPER}(?:{_LETTER}+|(?!['’]))")
#: Endings that a repeated name may take; they stay as they are.
_ENDING = re.compile(r"(?:s|es|а|у|ым|ом|ем|е|ой|ою|ы|ых|ым|ыми)$")
_INITIAL = re.compile(r"[a-zа-я]\.")
_MOST = 7
_GIVEN = {name.lower() for names in GIVEN_NAMES.values() for name in names.split()}


def _is_given(word: str) -> bool:
    return word in _GIVEN or "-" in word and word.split("-")[0] in _GIVEN


def _is_family(word: str) -> bool:
    return word in _FAMILY_NAMES or _FAMILY_FORM.fullmatch(word) is not None


def _full_names(text: str) -> list[tuple[int, int]]:
    found = []
    for run in _RUN.finditer(text):
        whole, start = run[0], run.start()
        if " " not in whole and "\t" not in whole and "\xa0" not in whole:
            word = whole.lower()
            if _is_given(word) and word not in _WORDS_TOO and not (whole.isupper() and len(whole) > 1) or text.endswith(_INTRODUCED, 0, start) and word not in _OTHER:
                found.append(run.span())
            continue
        parts = [(m.start() + start, m.end() + start, m[0].lower()) for m in _PARTS.finditer(whole)]
        named = lambda k: k < len(parts) and parts[k][2] not in _OTHER and parts[k][2].rstrip(".") not in _TITLES
        article, k = text.endswith(_ARTICLES, 0, start), 0
        while k < len(parts):
            word, last = parts[k][2], k
            while last < len(parts) and last - k < _MOST and named(last):
                last += 1
            alone = text[parts[k][0]:parts[k][1]].isupper() or word in _WORDS_TOO
            known = (k and parts[k - 1][2].rstrip(".") in _TITLES  # after a title
                     or _is_given(word) and (not alone or last > k + 1)
                     or not article and last > k + 1 and (
                         parts[k + 1][2] != word and _is_family(parts[k + 1][2])
                         or _INITIAL.fullmatch(word) and (_INITIAL.fullmatch(parts[k + 1][2]) and last > k + 2 or _is_family(parts[last - 1][2])))
                     or k == 0 and text.endswith(_INTRODUCED, 0, start)
                     or not article and 1 < last - k < 5 and last == len(parts) and _SPEAKS.match(text, parts[-1][1]))
            if last > k and known:
                found.append((parts[k][0], parts[last - 1][1]))
                k = last
            else:
                article = word in ("the", "der", "die", "das", "le", "la", "les", "el", "los", "las")
                k += 1
    return found


def people(text: str) -> list[tuple[int, int]]:
    """``start, end`` of every name of a person, and of every word of these names where it stands alone."""
    found = _full_names(text)
    words = {w.lower() for start, end in found for w in NAME_WORD.findall(text[start:end]) if len(w) > 1} - _OTHER
    if not words:
        return found
    taken, at, out = found, 0, list(found)
    for m in NAME_WORD.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at < len(taken) and taken[at][0] <= m.start():
            continue
        word = m[0].lower()
        stem = word if word in words else _ENDING.sub("", word)
        if stem in words:
            out.append((m.start(), m.start() + len(stem)))
    return sorted(out)
