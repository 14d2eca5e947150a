"""Common given names by script and gender.

Names that are also ordinary words or well-known places, such as Will, May or Florence, are left out: before
another capitalised word they are too often no person.
"""

GIVEN_NAMES = {script_and_gender: names.split() for script_and_gender, names in {
    ("latin", "female"): """
        Abigail Ada Adele Adriana Agata Agnes Agnieszka Aicha Aisha Alejandra Aleksandra Alessandra Alexandra Alexis Alice Alicia
        Alina Alison Allison Alma Amanda Amelia Amelie Amina Amira Amy Ana Anastasia Andrea Angela Angelina Anita Anja Anke Ann
        Anna Anne Annette Annika Antonia Ashley Astrid Asuka Audrey Ayse Barbara Beata Beatrice Beatriz Becky Bernadette Beth Betty
        Birgit Brenda Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Caroline Catalina Caterina Catherine Cathy
        Cecilia Celine Chantal Charlotte Chiara Christina Christine Cindy Claire Clara Claudia Colette Corinne Cristina Cynthia
        Dagmar Daniela Danielle Deborah Debra Deepika Delphine Denise Diana Diane Divya Dolores Dominika Donna Dora Doris Dorota
        Dorothy Edith Eileen Elaine Elena Eleanor Elif Elisa Elisabeth Elise Elizabeth Elke Ella Ellen Elodie Elsa Emilia Emily
        Emine Emma Erica Erika Esther Eva Evelyn Ewa Fatima Fatma Federica Fernanda Fiona Francesca Franziska Frida Gabriela
        Gabrielle Genevieve Gertrud Gina Giovanna Gisela Giulia Gloria Greta Gudrun Guadalupe Hanna Hannah Hatice Heather Heidi
        Heike Helen Helena Helga Henrietta Hilda Hildegard Ida Ilse Ines Inga Ingrid Irene Irina Isabel Isabella Isabelle Iwona
        Jacqueline Jana Jane Janet Janice Jasmin Jean Jeanne Jennifer Jenny Jessica Jill Joan Joana Joanna Johanna Josephine
        Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Karolina Katarzyna Kate Katharina
        Katherine Kathleen Kathryn Katja Katrin Kavita Kayla Kelly Kerstin Khadija Kimberly Kirsten Klara Kristen Kristin Kristina
        Laura Lauren Layla Lea Leila Lena Leonie Leticia Lina Linda Lisa Liv Lorena Louise Lucia Lucie Lucy Luisa Lydia
        Madeleine Magdalena Maike Maja Malgorzata Manon Manuela Margaret Margarita Margot Maria Mariana Marianne Marie Marina
        Marion Marlene Marta Martha Martina Mary Mathilde Matilda Megan Meike Melanie Melissa Mercedes Meryem Mia Michaela Michelle
        Miriam Monika Monique Nadia Nadine Nancy Naomi Natalia Natalie Nathalie Neha Nicole Nina Noemi Nora Olga Olivia
        Paola Patricia Paula Pauline Petra Pilar Pooja Priya Rachel Raquel Rebecca Regina Renata Renate Rita Roberta Rocio
        Rosa Rosario Roxana Ruth Sabine Sabrina Sakura Samantha Samira Sandra Sara Sarah Sandrine Selma Sharon Sheila Shirley Silke
        Silvia Simone Sofia Sofie Solveig Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Sunita Susan Susana Susanne
        Suzanne Svetlana Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Tina Tracy Ulrike Ursula Ute Valentina Valerie Vanessa
        Vera Veronica Veronika Veronique Victoire Waltraud Wanda Wendy Wiebke Ximena Yasmin Yolanda Yuki Yvette Yvonne Zainab
        Zeynep Zoe Zofia Zuzana""",
    ("latin", "male"): """
        Aaron Abdul Abdullah Abraham Achim Adam Adrian Agustin Ahmed Ahmet Akira Alan Alain Albert Alberto Alejandro Aleksander
        Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred Ali Alistair Allan Alvaro Amit Anders Andre Andreas Andrei Andres
        Andrew Andrzej Angelo Anthony Antoine Anton Antonio Armin Arnaud Arnold Arthur Arturo Ashok Axel Barry Bartosz Bastien
        Ben Benjamin Benoit Bernard Bernd Bernhard Bertrand Bjorn Bogdan Boris Brandon Brian Bruno Bruce Burak Carl Carlo Carlos
        Cedric Cesar Charles Christian Christoph Christophe Christopher Claude Claudio Clemens Craig Cristian Curtis Damian Damien
        Daniel Daniele Dario Darren David Dennis Derek Detlef Didier Diego Dieter Dietmar Dimitri Dirk Dmitri Dominik Donald Douglas
        Dylan Eduardo Edward Edwin Emanuel Emil Emilio Emmanuel Emre Enrico Enrique Eric Erich Erik Ernesto Ernst Ethan Etienne
        Eugene Fabian Fabien Fabio Federico Felipe Felix Ferdinand Fernando Filip Florian Francesco Francis Francisco Franck Franco
        Francois Frank Franz Fred Frederic Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey Georg George Georges Gerald Gerard
        Gerhard Gianluca Gilbert Giorgio Giovanni Giuseppe Goran Gordon Graham Greg Gregor Gregory Grzegorz Guido Guillaume
        Guillermo Gunter Gustav Gustavo Hamza Hans Harald Harold Haruto Hasan Hassan Hector Heinrich Heinz Helmut Hendrik Henri Henrik
        Henry Herbert Hermann Hiroshi Holger Horst Howard Hubert Hugo Hussein Ian Ibrahim Ignacio Igor Ivan Ismail Jacek Jack
        Jacob Jacques Jaime Jakob Jakub James Jamie Jan Janusz Jason Javier Jeff Jeffrey Jens Jeremy Jerome Jerzy Jesper Jimmy
        Joachim Joao Joaquin Joe Joel Johan Johann Johannes John Jonas Jonathan Jorge Jose Josef Joseph Joshua Juan Julian Julien
        Julio Jurgen Justin Kai Karim Karl Karsten Kazuo Keith Kemal Ken Kenji Kenneth Kenta Kevin Khaled Klaus Konrad Krzysztof Kurt
        Kyle Lars Laszlo Laurent Lawrence Leo Leon Leonard Leonardo Leszek Liam Lorenzo Louis Luc Luca Lucas Ludwig Luigi Luis Luiz Lukas
        Lukasz Luke Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marcello Marcin Marco Marcos Marcus Marek Mario Marius
        Markus Martin Massimo Mateo Mateusz Mathias Mathieu Matteo Matthew Matthias Maurice Mauricio Max Maxime Mehmet Michael Michal
        Michel Michele Miguel Mihai Mikael Mike Mikhail Milan Mohamed Mohammad Mohammed Morten Muhammad Murat Mustafa Nathan
        Nicholas Nick Nicolas Niels Nikhil Niklas Nikolai Nikos Nils Norbert Oliver Olivier Omar Oscar Oskar Osman Otto Pablo Paolo
        Pascal Patrice Patrick Paul Paulo Pavel Pawel Pedro Per Peter Philip Philipp Philippe Phillip Pierre Pietro Piotr Quentin
        Rafael Rahul Rainer Rajesh Ralf Ralph Ramon Raphael Raul Raymond Reinhard Rene Ricardo Riccardo Richard Robert Roberto Robin
        Rodrigo Roger Roland Rolf Roman Ronald Rudolf Rupert Russell Ryan Salvatore Sam Samuel Sandeep Sanjay Scott Sean Sebastian
        Sebastien Serge Sergei Sergio Shaun Silvio Simon Stanislaw Stefan Stefano Stephan Stephane Stephen Steve Steven Stuart Sunil Sven
        Szymon Tadeusz Takashi Takeshi Tariq Ted Theo Theodor Theodore Thierry Thomas Thorsten Tim Timothy Tobias Tom Tomas Tomasz Tony
        Torsten Udo Ulrich Umberto Uwe Valentin Vasile Victor Viktor Vijay Vikram Vincent Vincenzo Vladimir Volker Walter Werner Wilhelm
        William Wojciech Wolfgang Xavier Yann Yannick Yusuf Yves Zbigniew Zoltan""",
    ("cyrillic", "female"): """
        Александра Алина Алла Анастасия Ангелина Анна Антонина Арина Валентина Валерия Варвара Василиса Вероника Виктория Галина Дарья
        Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Ксения Лариса Лидия Людмила Маргарита
        Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Светлана София Софья Таисия Тамара Татьяна
        Ульяна Юлия Яна Ярослава""",
    ("cyrillic", "male"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артем Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
        Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья
        Кирилл Константин Леонид Лев Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан Семён Семен Сергей
        Станислав Степан Тимофей Тимур Федор Фёдор Филипп Эдуард Юрий Яков Ярослав""",
}.items()}
